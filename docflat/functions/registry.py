"""Session functions callable by name from SQL text.

They are SQL functions, so calls are inlined into the plan like any built-in expression: no
Python worker is involved.  Registering again replaces them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_YMD = "(year({d}) * 10000 + month({d}) * 100 + day({d}))"

_FUNCTIONS = {
    "toLower": "(s STRING) RETURNS STRING RETURN lower(s)",
    "toUpper": "(s STRING) RETURNS STRING RETURN upper(s)",
    "calculateAge": (
        "(birth DATE, as_of DATE) RETURNS INT RETURN "
        "CASE WHEN as_of IS NULL THEN CAST(NULL AS INT) "
        "WHEN birth IS NULL THEN -1 "
        f"ELSE CAST(({_YMD.format(d='as_of')} - {_YMD.format(d='birth')}) DIV 10000 AS INT) END"
    ),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Make ``toLower``, ``toUpper`` and ``calculateAge`` callable by name in ``spark``."""
    for name, body in _FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(_FUNCTIONS)
