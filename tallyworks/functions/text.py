"""Column expressions for normalizing names."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, regexp_replace, upper


def _normalize_nfd(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFD")


def folded(name_col: str) -> Column:
    """Uppercase a name and strip its accents for case- and accent-insensitive comparison.

    Spark has no built-in Unicode normalization, so that step runs in a Python Arrow UDF. Apply this
    to distinct names, not to every vote row.
    """
    decomposed = arrow_udf(_normalize_nfd, "string")(name_col)
    return upper(regexp_replace(decomposed, r"\p{M}", ""))
