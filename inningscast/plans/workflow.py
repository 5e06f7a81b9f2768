"""End-to-end pipeline from a folder of CSV exports to forecasts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from inningscast.models.forest import FOREST_DEPTH
from inningscast.models.store import load_models
from inningscast.operators.cleaning import (
    RETAINED_COLUMNS,
    clean_deliveries,
    has_real_date,
    in_scope,
    stage_audit,
    temporal_split,
)
from inningscast.operators.columns import require_columns
from inningscast.operators.correlation import correlation_grid
from inningscast.plans.forecasting import answer_requests, train_and_compare
from inningscast.plans.ingestion import ingest_csv
from inningscast.rules import Rules
from inningscast.sources.sinks import write_table

logger = logging.getLogger(__name__)


def run_from_csv(
    csv_folder: str,
    requests: DataFrame,
    rules: Rules,
    output: str,
    line_ending: str | None = None,
    forest_depth: int | None = FOREST_DEPTH,
) -> DataFrame:
    """Ingest, clean, profile and split the data, train and compare models, and score ``requests``.

    The CSV files are parsed once; downstream steps read the typed table. Written under ``output``:

    - ``deliveries``: the typed rows and the quarantined malformed lines;
    - ``unusable_dates``: in-scope rows dropped for a missing or invalid date;
    - ``stage_audit``: row and column counts after each cleaning stage and the split;
    - ``correlations``: the correlation matrix of the cleaned rows;
    - ``models`` and ``comparison``: the four fitted models and their test errors;
    - ``forecasts``: the linear model's prediction interval per request. This table is returned.
    """
    require_columns(requests, ["request_id"])
    spark = requests.sparkSession
    deliveries = ingest_csv(
        spark, csv_folder, f"{output}/deliveries", line_ending
    ).accepted
    write_table(
        deliveries.filter(in_scope(rules) & ~has_real_date()),
        f"{output}/unusable_dates",
    )

    audit_df = write_table(stage_audit(deliveries, rules), f"{output}/stage_audit")
    for stage in sorted(audit_df.collect(), key=lambda row: row.stage_no):
        logger.info(
            "%s: %d rows, %d columns", stage.stage, stage.row_count, stage.column_count
        )
    cleaned_df = clean_deliveries(deliveries, rules).select(*RETAINED_COLUMNS)
    write_table(correlation_grid(cleaned_df), f"{output}/correlations")

    train_and_compare(temporal_split(deliveries, rules), rules, output, forest_depth)
    linear_model = load_models(spark, f"{output}/models", ["linear"])["linear"]
    return answer_requests(requests, linear_model, rules, f"{output}/forecasts")
