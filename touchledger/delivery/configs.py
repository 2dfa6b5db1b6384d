"""Run one backfill per row of a configuration table."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row

from touchledger.delivery.backfill import CachedSource, Source, backfill
from touchledger.delivery.sender import DeliveryOptions
from touchledger.operators.events import Destination, InvalidOptionsError
from touchledger.operators.routing import WEB

REPORT_SCHEMA = """
    config_id bigint, mode string, refusal string,
    processed bigint, kept bigint, sent bigint, skipped bigint, failed bigint, test boolean, success boolean
"""


def run_configs(
    configs: DataFrame,
    get_csv_path: Callable[[], str],
    sql: str,
    delivery: DeliveryOptions,
    folder: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run each config and report its counts. Invalid configs read and send nothing, and report why in `refusal`.

    Config rows only flag which sources to use. `get_csv_path` is called lazily, when a run needs the CSV source.
    Runs execute sequentially so that together they respect the rate limit. The CSV exports are parsed once.
    """
    spark = configs.sparkSession
    config_rows = configs.collect()
    is_csv_shared = sum(bool(config.csv_given) for config in config_rows) > 1
    make_source = partial(CachedSource, parsed={}) if is_csv_shared else Source
    reports = []
    for config in config_rows:
        report = {"config_id": config.config_id, "mode": config.mode}
        try:
            destination = _build_destination(config)
            source_args = get_csv_path() if config.csv_given else None, (
                sql if config.sql_given else None
            )
            source = make_source(*source_args, free_form_times=False)
        except InvalidOptionsError as error:
            reports.append(report | {"refusal": error.reason})
            continue
        run_delivery = (
            delivery
            if config.batch_size is None
            else replace(delivery, batch_size=max(config.batch_size, 1))
        )
        run = backfill(
            spark,
            source,
            destination,
            run_delivery,
            f"{folder}/config-{config.config_id}",
            as_of,
        )
        reports.append(report | run.finish())
    return spark.createDataFrame(reports, REPORT_SCHEMA)


def _build_destination(config: Row) -> Destination:
    """Build a config's destination. Test mode and the click signal check are enabled unless their flag is 0."""
    namespace = config.pixel_id if config.mode == WEB else config.dataset_id
    return Destination(
        config.mode,
        namespace,
        strict=config.strict_attr != 0,
        test=config.test_flag != 0,
    )
