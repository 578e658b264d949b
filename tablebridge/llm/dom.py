"""A small document tree for real-world HTML, and simple tree matching between two trees."""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCK = frozenset("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
                  "h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: What an opening tag ends when it is still open: the tag, and the tags that keep the search inside them.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
          "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}), "option": ({"option"}, {"select"})}


class Node:
    """An element: ``label`` names its tag, class and id, ``names`` holds them whole; ``children`` holds nodes and strings."""

    __slots__ = ("tag", "names", "label", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]) -> None:
        self.tag = tag
        named = " ".join(v for k in ("class", "id", "role") if (v := attributes.get(k)))
        self.names = frozenset(named.lower().split())
        self.label = (tag, frozenset("".join(c if c.isalnum() else " " for c in named.lower()).split()) if named else frozenset())
        self.children: list[Node | str] = []


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]

    def _end(self, tags: set[str], within: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in BLOCK:
            self._end({"p"}, {"article", "body", "div", "li", "section", "td", "th", "button"})
        if tag in CLOSES:
            self._end(*CLOSES[tag])
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._end({tag}, {"td", "th"} - {tag} if tag not in BLOCK else set())

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def parse(html: str | None) -> Node:
    """The tree of a page; unclosed and misnested tags are closed the way browsers mostly do."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _kinds(node: Node) -> list[list[Node]]:
    """The block elements in ``node``; those with the same label are taken together as one repeated node."""
    kinds: dict[tuple, list[Node]] = {}
    for c in node.children:
        if isinstance(c, Node) and c.tag in BLOCK:
            kinds.setdefault(c.label, []).append(c)
    return list(kinds.values())


def match(a: list[Node], b: list[Node], pairs: dict[int, int], depth: int = 60) -> int:
    """Simple tree matching: the size of the largest order-preserving match of two (repeated) nodes.

    ``pairs`` receives, for each matched node of ``b``, the ``id`` of the first node that it matches in ``a``.
    Nodes more than ``depth`` levels down, which only broken pages have, are not matched.
    """
    if a[0].label != b[0].label or not depth:
        return 0
    left, right = _kinds(a[0]), _kinds(b[0])
    sub = [[{} for _ in right] for _ in left]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, x in enumerate(left):
        for j, y in enumerate(right):
            gain = match(x, y, sub[i][j], depth - 1)
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + gain)
    i, j = len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.update(sub[i][j])
    pairs.update({id(n): id(a[0]) for n in b})
    return 1 + best[-1][-1]
