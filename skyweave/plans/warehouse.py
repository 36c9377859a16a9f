"""Populate a warehouse by loading cleaned CSV files, or by building it from raw files with a data quality gate."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from skyweave.cleaning.release import clean_release
from skyweave.model import DEFAULT_MISSING_TOKENS
from skyweave.operators.concurrency import run_concurrently
from skyweave.operators.fields import empty_to_null, to_table_types
from skyweave.plans.export import write_outputs
from skyweave.quality.constraints import (
    check_load_rules,
    load_rule_violations,
    repair_country_codes,
)
from skyweave.sources.catalog import Warehouse
from skyweave.sources.datasets import Network, Release, replace_export
from skyweave.storage.scratch import frees_scratch, snapshot

log = logging.getLogger(__name__)


def _validate_load_rules(network: Network) -> tuple[DataFrame, bool]:
    """Return the load rule report and whether all rules passed."""
    report = snapshot(check_load_rules(network), broken=F.sum("broken_rows"))
    if report.metrics["broken"]:
        log.warning("%d rows break a load rule", report.metrics["broken"])
    return report.rows, not report.metrics["broken"]


@frees_scratch
def load_warehouse(csv_dir: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the six tables from the CSV files (with headers) in ``csv_dir``, then validate and count the rows.

    The load is not rolled back if the quality gate fails, so ``load_rule_violations`` can list invalid rows in place.
    """
    warehouse.recover()
    loaded = warehouse.replace_tables(
        repair_country_codes(Network.from_csv(warehouse.spark, csv_dir))
    )
    report, passed = _validate_load_rules(loaded)
    return report.withColumn("gate_passed", lit(passed))


@frees_scratch
def build_warehouse(
    raw_dir: str,
    csv_dir: str,
    warehouse: Warehouse,
    missing_tokens: Sequence[str] = DEFAULT_MISSING_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Clean the raw files, export them to ``csv_dir``, and publish the six tables if all load rules pass.

    Otherwise, leave the published tables unchanged and write the failures to the warehouse's ``violations`` directory.
    """
    warehouse.recover()
    spark = warehouse.spark
    cleaned = clean_release(
        Release.from_files(spark, raw_dir, missing_tokens, multi_line)
    )
    candidate = cleaned.network.transform(lambda df, _: empty_to_null(df))
    (report, passed), _ = run_concurrently(
        spark,
        lambda: _validate_load_rules(candidate),
        lambda: write_outputs(spark, cleaned.outputs, csv_dir),
    )
    if passed:
        warehouse.replace_tables(candidate.transform(to_table_types))
    else:
        replace_export(
            spark,
            {"violations": load_rule_violations(candidate)},
            f"{warehouse.folder}/violations",
        )
    return report.drop("null_fields").withColumn("published", lit(passed))
