"""Reference implementations of the jobs, written as plain single-node DuckDB SQL.

A job's definition is ``sql/<job>.sql`` next to its module, and the tests compare the job's output against it.
Definitions share no code or layout tables with the jobs. They may use the shared SQL in ``operators/sql/terms.sql``
and reference a field of ``resto`` with a ``@kind(start, length)`` macro, where ``kind`` is a key of
``FIELD_SQL_TEMPLATES``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_CODE_SQL = "nullif(trim({0}, ' '), '')"
_STRIP_INVALID_CHARS_SQL = (
    r"""regexp_replace(translate({0}, '$_', '  '), '[\\|,"}}@]', '', 'g')"""
)
_TEXT_SQL = _CODE_SQL.format(
    f"replace(replace(replace({_STRIP_INVALID_CHARS_SQL}, '     ????', ''), '?', ''), 'yyyymmdd', '')"
)
_COUNT_SQL = (
    "CASE WHEN regexp_full_match({0}, ' *[0-9]+ *') THEN try_cast({0} AS BIGINT) END"
)
_DATE_SQL = "CASE WHEN regexp_full_match({0}, '[0-9]{{8}}') AND {0} >= '0001' THEN try_strptime({0}, '%Y%m%d')::DATE END"
_BASE62_SQL = (
    "CASE WHEN regexp_full_match({0}, '[0-9A-Za-z]{{3}}') THEN list_dot_product([3844, 62, 1], "
    "[ascii(c) - CASE WHEN c >= 'a' THEN 61 WHEN c >= 'A' THEN 55 ELSE 48 END FOR c IN string_split({0}, '')]"
    ")::BIGINT END"
)

FIELD_SQL_TEMPLATES = {
    "raw": "{0}",
    "code": _CODE_SQL,
    "text": _TEXT_SQL,
    "office": f"regexp_replace({_CODE_SQL}, '^0+$', '99')",
    "loan": f"CASE WHEN {{0}} = repeat('?', 10) THEN repeat('0', 10) ELSE {_CODE_SQL} END",
    "count": _COUNT_SQL,
    "littered_count": _COUNT_SQL.format(_TEXT_SQL),
    "money": f"(coalesce({_COUNT_SQL}, 0) * 0.01)::DECIMAL(18, 2)",
    "tenths": f"(coalesce({_COUNT_SQL}, 0) * 0.1)::DECIMAL(18, 6)",
    "premium": f"(coalesce({_COUNT_SQL}, 0) * 0.00001)::DECIMAL(18, 6)",
    "rate": f"(coalesce({_COUNT_SQL}, 0) * 0.000001)::DECIMAL(18, 6)",
    "base62": f"(coalesce({_BASE62_SQL}, 0) * 0.01)::DECIMAL(18, 2)",
    "date": _DATE_SQL,
}


def get_definition_path(job: Callable) -> Path:
    """Return the path to a job's reference SQL. Approximate and model-based jobs have no such file."""
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def load_definition(job: Callable) -> str:
    """Load the reference SQL for ``job`` as a single DuckDB statement over views named after the tables."""
    return expand_query(get_definition_path(job).read_text("utf-8"))


def expand_query(query: str) -> str:
    """Prepend the shared SQL to ``query`` and expand all field macros."""
    shared_sql = (Path(__file__).parent / "operators" / "sql" / "terms.sql").read_text(
        "utf-8"
    )
    return re.sub(
        r"@(\w+)\(([^()]+)\)",
        lambda match: FIELD_SQL_TEMPLATES[match[1]].format(
            f"substring(coalesce(resto, ''), {match[2]})"
        ),
        f"{shared_sql}\nSELECT * FROM (\n{query}\n)",
    )
