"""Write reports as single JSON Lines files, the format that dashboards load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from shelfscope.sources.files import Location


def write_report(
    report: DataFrame,
    path: str,
    order_by: Sequence[Column] = (),
    *,
    replace: bool = False
) -> None:
    """Atomically write an aggregated DataFrame to a single file at `path`.

    Null fields are omitted. Only the final write runs in a single task:
    unlike `coalesce`, `repartition` keeps the upstream stages parallel.
    """
    target = Location.of(report.sparkSession, path)
    if not replace:
        target.require_absent()
    output_df = report.repartition(1)
    if order_by:
        output_df = output_df.sortWithinPartitions(*order_by)
    with target.parent.staging() as staging_dir:
        output_dir = staging_dir / "report"
        options = {
            "ignoreNullFields": True,
            "compression": "none",
            "maxRecordsPerFile": 0,
        }
        output_df.write.options(**options).json(str(output_dir))
        if not output_dir.files():
            (output_dir / "empty.json").write_text("")
        (part_file,) = output_dir.files()
        if replace:
            target.set_aside()
        (output_dir / part_file).move_to(target)
