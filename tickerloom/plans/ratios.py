"""Load and refresh the ratio table. Statements and prices are read from the feeds or from stored panels."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tickerloom.functions.numbers import within
from tickerloom.operators.checks import require_rules
from tickerloom.operators.cleaning import clean_ratio_values
from tickerloom.operators.ratio_inputs import join_annual_panels
from tickerloom.operators.ratios import compute_ratios
from tickerloom.operators.tickers import filter_by_tickers
from tickerloom.plans import datasets
from tickerloom.plans.constraints import screened
from tickerloom.plans.context import Context, JobResult
from tickerloom.plans.pending import find_pending
from tickerloom.plans.quarantine import record_failed_tickers
from tickerloom.runtime import run_concurrently
from tickerloom.warehouse.panels import PanelStore
from tickerloom.warehouse.tables import RATIOS


def load_ratios(context: Context) -> JobResult:
    """Append the 30 ratios, uncleaned, for companies that have none. Returns the added rows.

    A missing statement or price nulls only the ratios that depend on it. A company fails if the vendor has no usable
    year for it, or if any of its rows would violate an active constraint.
    """
    with (
        context.warehouse.change() as change,
        find_pending(context, change, RATIOS) as pending,
    ):
        with (
            datasets.newest_panels(pending.context, tickers=pending.tickers) as panels,
            screened(
                change, RATIOS, compute_ratios(join_annual_panels(*panels.values()))
            ) as (accepted, rejected),
        ):
            added = change.append(RATIOS, accepted)
            errors = pending.without(added, rejected).withColumn(
                "error", lit("the vendor supplies no usable year")
            )
            failed_count = record_failed_tickers(
                change, "load_ratios", errors, rejected
            )
    return pending.result(added, failed_tickers=failed_count)


def refresh_ratios(context: Context) -> JobResult:
    """Recompute and clean all companies' ratios, and overwrite the table if its keys are valid. Returns the table."""
    with datasets.newest_panels(
        context, tickers=datasets.get_company_tickers(context)
    ) as panels:
        return _replace_ratios(context, join_annual_panels(*panels.values()))


def store_panels(context: Context, names: Sequence[str] = datasets.PANELS) -> JobResult:
    """Write the named ratio inputs (all by default) as bucketed panels. Returns the join of all stored panels."""
    with datasets.newest_panels(context, names) as panels:
        run_concurrently(
            context.spark,
            *[
                partial(_get_panel_store(context).write, name, panels[name])
                for name in names
            ],
        )
    return JobResult(join_stored_panels(context))


def join_stored_panels(context: Context) -> DataFrame:
    """Join the stored panels on ticker and year. The bucketed join needs no shuffle and reads no feeds."""
    return join_annual_panels(
        *[
            _get_panel_store(context).read(name).hint("merge")
            for name in datasets.PANELS
        ]
    )


def reprice_ratios(context: Context) -> JobResult:
    """Refresh the ratio table with new prices, reusing the other stored panels to avoid parsing statements."""
    inputs = store_panels(context, ["prices"]).rows
    return _replace_ratios(
        context, filter_by_tickers(inputs, datasets.get_company_tickers(context))
    )


def _get_panel_store(context: Context) -> PanelStore:
    return PanelStore(context.spark, context.warehouse.root.path("panels"))


def _replace_ratios(context: Context, inputs: DataFrame) -> JobResult:
    settings = context.settings
    with context.warehouse.change() as change:
        ratios = compute_ratios(inputs.filter(within("year", settings.years)))
        written = change.replace(
            RATIOS, clean_ratio_values(ratios, settings.first_year)
        )
        require_rules(
            RATIOS.name,
            written,
            RATIOS.key,
            RATIOS.rules,
            datasets.get_company_tickers(context),
            settings.years,
        )
    return JobResult(written)
