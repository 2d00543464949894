"""Take a batch that proved bad back out of the merged facts.

Merges never delete, so a bad batch leaves its rows behind. Every fact row carries the time of
the run that wrote it: the rows of the batch's runs are removed, and each of their keys gets
back what the last remaining load that holds it gives. All other rows stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.plans.context import Catalog, LoadBuild
from reelflow.plans.models import FACT_KEYS
from reelflow.plans.refresh import DAILY_FACT_REPLAY_SQL, replay_loads
from reelflow.session import cut_lineage, fresh_run_folder
from reelflow.sources.store import TableStore
from reelflow.sources.tables import load_times, ts_literal

# The batch that the example withdraws.
EXAMPLE_BATCH = "2026-03-02"


def restored(fact: str, lost: DataFrame, builds: list[LoadBuild]) -> DataFrame | None:
    """The rows of `fact` for the keys in `lost`, each from the first of `builds` that has it; None without any."""
    keys, rows = list(FACT_KEYS[fact]), None
    for build in builds:
        if lost.isEmpty():
            break
        found = cut_lineage(build.model(fact).join(lost, keys, "left_semi"))
        rows = found if rows is None else rows.unionByName(found)
        lost = cut_lineage(lost.join(found.select(*keys).distinct(), keys, "left_anti"))
    return rows


def withdraw(store: TableStore, title_loads: DataFrame, credit_loads: DataFrame, load_id: str) -> bool:
    """Correct all three facts in `store` as if the loads had never held rows of `load_id`; whether anything changed.

    The facts are published in one commit, so a withdrawal that fails leaves all of them as
    they were. One that was done before, or of a batch never loaded, writes nothing.
    """
    bad = F.col("load_id") == load_id
    times = sorted({t for loads in (title_loads, credit_loads) for t in load_times(loads.where(bad))})
    if not times or not store.exists("popularity_fact") or f"withdrawn {load_id} {times[-1]}" in store.tags("popularity_fact"):
        return False
    good = [loads.where(~F.coalesce(bad, F.lit(False))) for loads in (title_loads, credit_loads)]
    # A run later than the batch's last holds none of the keys to restore.
    builds = [LoadBuild(*good, at) for at in reversed(load_times(good[0])) if at <= times[-1]]
    written = F.col("_updated_at").isin([ts_literal(t) for t in times])
    txn = store.transaction()
    for fact, keys in FACT_KEYS.items():
        now = store.read(fact)
        back = restored(fact, cut_lineage(now.where(written).select(*keys).distinct()), builds)
        kept = now.where(~written)
        txn.replace(fact, kept if back is None else kept.unionByName(back.select(*now.columns)), tag=f"withdrawn {load_id} {times[-1]}")
    txn.commit()
    return True


def withdraw_batch(spark: SparkSession, root: str, load_id: str = EXAMPLE_BATCH) -> DataFrame:
    """Merge every load into the facts, then withdraw one batch; the popularity fact afterwards."""
    store = TableStore(spark, fresh_run_folder(spark, "withdrawal"), fresh=True)
    replay_loads(spark, root, store)
    cat = Catalog(spark, root)
    withdraw(store, cat.title_loads, cat.credit_loads, load_id)
    return store.read("popularity_fact")


WITHDRAW_BATCH_SQL = DAILY_FACT_REPLAY_SQL.replace(
    "FROM title_loads", f"FROM (SELECT * FROM title_loads WHERE load_id IS DISTINCT FROM '{EXAMPLE_BATCH}')"
)
