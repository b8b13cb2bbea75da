"""Validate and load CSV deliveries.

A delivery is accepted if all three files have the exact expected headers, every row is well formed,
ids are non-null and unique per file, labels are 0 or 1, no feature is infinite, and the template lists
the test ids in the same order. Otherwise these errors would only surface downstream as a bad model or export.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.errors import DataError
from gapfold.operators.reshape import union_with_source
from gapfold.operators.validation import require_empty
from gapfold.phone_use import LABEL, SPEC
from gapfold.plans._refusals import refused
from gapfold.runtime import materialized
from gapfold.sources import deliveries
from gapfold.sources.csv_records import read_records
from gapfold.sources.delivery_store import DeliveryStore
from gapfold.sources.tables import Tables
from gapfold.sources.versions import Version
from gapfold.sources.workspace import Workspace
from gapfold.sources.workspace_tables import ADOPTED_TABLES_OUTPUT

DeliveryFolders = Mapping[int, str] | None


def _load_delivery_lines(
    spark: SparkSession, tables_dir: str, csv_folders: DeliveryFolders
) -> DataFrame:
    if csv_folders:
        return deliveries.read_delivery_folders(spark, csv_folders)
    return Tables(spark, tables_dir)["delivery_lines"]


def _publish_modelling_tables(
    workspace: Workspace,
    train_df: DataFrame,
    test_df: DataFrame,
    template_df: DataFrame,
    **metadata: object,
) -> Version:
    """Publish the parsed rows of a delivery as the workspace's modelling tables."""
    tables = {
        "survey_train": train_df.selectExpr(
            "id", *SPEC.raw, f"int({LABEL}) AS {LABEL}"
        ),
        "survey_test": test_df.select("id", *SPEC.raw),
        "submission_template": template_df.selectExpr(
            "id", "line_no - 1 AS row_no", LABEL
        ),
    }
    return workspace.output(ADOPTED_TABLES_OUTPUT).publish(tables, **metadata)


def validate_deliveries(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    csv_folders: DeliveryFolders = None,
    strict: bool = False,
) -> DataFrame:
    """Report validation errors for each delivery of train, test and template CSV files.

    The stored report also includes each file's fingerprint. ``csv_folders`` maps delivery ids to folders of
    CSV files to read instead of the ``delivery_lines`` table. With ``strict``, a rejected delivery
    raises an error after the report is written.
    """
    lines_df = _load_delivery_lines(spark, tables_dir, csv_folders)
    parsed_df = materialized(
        deliveries.parse_rows(lines_df, SPEC).drop(*SPEC.categorical)
    )
    report_df = Workspace(spark, output_dir).publish(
        "delivery_report", deliveries.validate(lines_df, parsed_df, SPEC)
    )
    if strict:
        require_empty(
            deliveries.get_invalid_files(report_df), "deliveries were refused"
        )
    return report_df.drop("faults", "fingerprint")


def ingest_deliveries(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    csv_folders: DeliveryFolders = None,
) -> DataFrame:
    """Publish typed train, test and template tables for the deliveries that pass validation.

    Any validation error rejects the whole delivery, which is then listed in the ``refused`` table. Existing
    rows are kept unless an accepted delivery with the same id overwrites them, so reruns are idempotent.
    Returns all published train and test rows.
    """
    store = DeliveryStore(Workspace(spark, output_dir).output("deliveries"), SPEC)
    store.load(_load_delivery_lines(spark, tables_dir, csv_folders))
    tables = store.tables()
    published_df = union_with_source(
        {split: tables[split] for split in ("train", "test")}, "split"
    )
    return published_df.select(
        "delivery_id", "split", "line_no", "id", *SPEC.raw, LABEL
    )


def adopt_delivery(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    csv_folders: DeliveryFolders = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest the deliveries and publish the latest accepted one as the workspace's modelling tables.

    ``output_dir`` can then be used as ``tables_dir`` for other jobs. Returns the row count of each
    table. If no delivery has ever been accepted, returns an empty DataFrame, or raises if ``strict``.
    """
    workspace = Workspace(spark, output_dir)
    store = DeliveryStore(workspace.output("deliveries"), SPEC)
    loaded_version = store.load(_load_delivery_lines(spark, tables_dir, csv_folders))
    published_tables = store.tables()
    latest_id = published_tables["train"].agg(F.max("delivery_id")).first()[0]
    if latest_id is None:
        error = DataError(
            f"no delivery with train rows was accepted; see {loaded_version.path}/refused"
        )
        return refused(
            spark, error, "table_name string, delivery_id bigint, n_rows bigint", strict
        )

    latest_dfs = [
        df.filter(F.col("delivery_id") == latest_id) for df in published_tables.values()
    ]
    adopted_version = _publish_modelling_tables(
        workspace, *latest_dfs, delivery_id=latest_id
    )
    count_exprs = [f"{latest_id}L AS delivery_id", "count(*) AS n_rows"]
    row_counts = {
        name: adopted_version.read(name).selectExpr(*count_exprs)
        for name in adopted_version.manifest["tables"]
    }
    return union_with_source(row_counts, "table_name")


def load_csv_folder(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and validate a folder containing the three CSV files, supporting multiline quoted fields.

    Returns the train and test rows with their per-file ``record_no``. Raises on a missing file, an unclosed quote or any
    delivery validation error. If ``output_dir`` is set, the rows are also published as its modelling tables.
    """
    file_names = list(deliveries.get_file_columns(SPEC))
    records_df = materialized(
        read_records(spark, tables_dir, file_names).withColumn("delivery_id", F.lit(0))
    )
    parsed_df = materialized(deliveries.parse_rows(records_df, SPEC))
    require_empty(
        deliveries.get_invalid_files(deliveries.validate(records_df, parsed_df, SPEC)),
        f"{tables_dir} was refused",
    )
    train_df, test_df, template_df = (
        parsed_df.filter(F.col("file_name") == name) for name in file_names
    )
    if output_dir:
        _publish_modelling_tables(
            Workspace(spark, output_dir),
            train_df,
            test_df,
            template_df,
            csv_folder=tables_dir,
        )
    output_exprs = [
        "line_no - 1 AS record_no",
        "id",
        *SPEC.raw,
        f"int({LABEL}) AS {LABEL}",
    ]
    return union_with_source({"train": train_df, "test": test_df}, "split").selectExpr(
        "split", *output_exprs
    )


def check_id_order(
    spark: SparkSession, tables_dir: str, *, csv_folders: DeliveryFolders = None
) -> DataFrame:
    """Check that each delivery's template lists the test ids in the same order, and report any mismatch."""
    return deliveries.compare_id_order(
        _load_delivery_lines(spark, tables_dir, csv_folders)
    )
