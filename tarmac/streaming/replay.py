"""Backfill a streaming job's tables by replaying an archived table through it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tarmac.functions.clock import EPOCH, timestamp_ntz_literal
from tarmac.session import small_splits
from tarmac.sources.files import Folder
from tarmac.sources.tables import SMALL_ROW_GROUPS
from tarmac.streaming.job import StreamJob


def replay(
    job: StreamJob,
    archive_df: DataFrame,
    arrival_col: str,
    cutoffs: Sequence[datetime] = (),
) -> DataFrame:
    """Replay all rows through a new job in ``arrival_col`` order and return the job's result.

    The archive is split at the ascending ``cutoffs``, or into three equal periods by default. The
    periods are moved one at a time into the ``landing`` folder under the job's root. Before the
    last one, the job is stopped and resumed from its checkpoint, just as it will be when it
    continues reading that folder after the backfill.
    """
    if not cutoffs:
        min_ts, max_ts = (
            ts or EPOCH
            for ts in archive_df.agg(F.min(arrival_col), F.max(arrival_col)).first()
        )
        cutoffs = [min_ts + (max_ts - min_ts) / 3 * index for index in (1, 2)]
    period = sum(
        (col(arrival_col) > timestamp_ntz_literal(ts)).eqNullSafe(True).cast("int")
        for ts in cutoffs
    )
    root = Folder(job.spark, job.root)
    df = archive_df.select(*job.columns, period.alias("period"))
    with small_splits(archive_df.sparkSession):
        df.write.options(**SMALL_ROW_GROUPS).partitionBy("period").parquet(
            f"{root.path}/waiting"
        )
    root.create_folder("landing")

    def move_to_landing(index: int) -> None:
        staging_dir = f"waiting/period={index}"
        if not root.has(staging_dir):
            df.drop("period").filter("false").write.parquet(
                f"{root.path}/{staging_dir}"
            )
        root.move(staging_dir, f"landing/{index}")

    move_to_landing(0)
    with job.running(job.watch(f"{root.path}/landing")) as query:
        query.processAllAvailable()
        for index in range(1, len(cutoffs)):
            move_to_landing(index)
            query.processAllAvailable()
    move_to_landing(len(cutoffs))
    job.catch_up(job.watch(f"{root.path}/landing"))
    return job.result()
