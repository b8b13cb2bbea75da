"""Storage for the parsed rows of accepted deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.operators.lookups import LookupTable, join_lookup
from gapfold.operators.merges import upsert
from gapfold.operators.reshape import summarize
from gapfold.runtime import materialized
from gapfold.sources import deliveries
from gapfold.sources.versions import Output, Version
from gapfold.spec import TableSpec

_FILES_BY_TABLE = {
    "train": deliveries.TRAIN_FILE,
    "test": deliveries.TEST_FILE,
    "template": deliveries.TEMPLATE_FILE,
}


class DeliveryStore:
    """Incremental store: each load appends new or changed deliveries and writes a delivery-to-load index."""

    def __init__(self, output: Output, spec: TableSpec):
        self._output = output
        self._spec = spec

    def _typed(self, rows: DataFrame, file_name: str) -> DataFrame:
        columns = deliveries.get_file_columns(self._spec)[file_name]
        label = self._spec.label
        df = rows.filter(F.col("file_name") == file_name).select(
            "load", "delivery_id", "line_no", *columns
        )
        return (
            df.withColumn(label, F.col(label).try_cast("int"))
            if file_name == deliveries.TRAIN_FILE
            else df
        )

    def load(self, lines: DataFrame) -> Version:
        """Validate the deliveries and publish the accepted ones; invalid files are listed in ``refused``.

        An accepted delivery replaces the previous one with the same id, unless its files are unchanged. A rejected
        delivery leaves the previous one in place.
        """
        rows = materialized(deliveries.parse_rows(lines, self._spec))
        previous = self._output.latest()
        version = self._output.draft()
        report = version.write("report", deliveries.validate(lines, rows, self._spec))
        fingerprint_expr = (
            "concat_ws(',', sort_array(collect_list(file_name || ':' || fingerprint)))"
        )
        new_entries = summarize(
            report.filter("accepted"),
            ["delivery_id"],
            content=fingerprint_expr,
            load=F.lit(version.name),
        )
        index = new_entries
        if previous is not None:
            new_entries = new_entries.join(
                previous.read("index"), ["delivery_id", "content"], "left_anti"
            )
            index = upsert(previous.read("index"), new_entries, ["delivery_id"]).drop(
                "action"
            )
        new_rows = join_lookup(rows, new_entries.drop("content"), ["delivery_id"])
        tables = {
            name: self._typed(new_rows, file_name)
            for name, file_name in _FILES_BY_TABLE.items()
        }
        version.write_all(
            tables | {"index": index, "refused": deliveries.get_invalid_files(report)}
        )
        return version.commit()

    def tables(self) -> dict[str, DataFrame]:
        """Return the 'train', 'test' and 'template' rows of all published deliveries."""
        join_keys = ["delivery_id", "load"]
        current_loads = LookupTable(
            self._output.current().read("index").select(*join_keys)
        )
        return {
            name: current_loads.onto(
                self._output.read_all(name), join_keys, "left_semi"
            ).drop("load")
            for name in _FILES_BY_TABLE
        }
