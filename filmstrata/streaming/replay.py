"""Replays stored tables through a streaming job, to backfill its output or test checkpoint recovery."""

from filmstrata.sources import folders
from filmstrata.sources.deliveries import DEFAULT_DELIVERIES, assign_delivery_number
from filmstrata.sources.scratch import scratch_folder
from filmstrata.sources.tables import input_path, read_input, stream_input
from filmstrata.streaming.job import StreamingJob, catch_up


def replay(
    job: StreamingJob, data_dir: str, num_deliveries: int = DEFAULT_DELIVERIES
) -> None:
    """Replay the input tables in `data_dir` through a new job as file streams, in arrival order.

    Rows are split, unmodified, into consecutive deliveries. The job stops after each delivery and
    restarts from its checkpoint for the next, as it would under a scheduler.
    """
    spark = job.spark
    replay_dir = scratch_folder(job.spark, "feed")
    tables = {name: read_input(spark, data_dir, name) for name in job.inputs}
    delivery_col = assign_delivery_number(
        list(tables.values()), job.arrival, num_deliveries
    )
    for name, table in tables.items():
        table.withColumn("delivery", delivery_col).write.partitionBy(
            "delivery"
        ).parquet(f"{replay_dir}/waiting/{name}")
        folders.make_folder(spark, input_path(replay_dir, name))

    job.seed(data_dir)
    for delivery in range(num_deliveries):
        for name, table in tables.items():
            staging_path = f"{replay_dir}/waiting/{name}/delivery={delivery}"
            landing_path = f"{input_path(replay_dir, name)}/{delivery}"
            if folders.exists(spark, staging_path):
                folders.rename(spark, staging_path, landing_path)
            else:
                table.limit(0).write.parquet(landing_path)
        catch_up(
            job.writer(*(stream_input(spark, replay_dir, name) for name in tables))
        )
