"""Move tabular data between Spark DataFrames, CSV datasets and SQL tables.

The public operations, all distributed Spark jobs:

* reading: :func:`read_csv`, :func:`read_parts`, :func:`infer_types`;
* writing: :func:`write_csv` (optionally in parts near a target size);
* pandas frames: :func:`from_pandas`;
* tables: :func:`to_storable`, :func:`register_table`, :func:`publish_table`,
  :func:`drop_table`, :func:`query`.
"""

from .catalog.tables import drop_table, publish_table, query, register_table
from .functions.client_frames import from_pandas
from .functions.storable import UnstorableColumn, to_storable
from .sinks.csv_writer import write_csv

__all__ = [
     "UnstorableColumn", "drop_table", "from_pandas",
    "publish_table", "query", "register_table", "to_storable", "write_csv",
]
