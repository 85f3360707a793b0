"""DataFrame operators: ``DataFrame -> DataFrame`` steps reused by the table builders."""

from retailstar.operators.dedup import latest_per_key
from retailstar.operators.members import infer_members, missing_keys, union_distinct
from retailstar.operators.ranking import global_rank, top_n
from retailstar.operators.quality import Check, run_checks

__all__ = [
    "Check",
    "global_rank",
    "infer_members",
    "latest_per_key",
    "missing_keys",
    "run_checks",
    "top_n",
    "union_distinct",
]
