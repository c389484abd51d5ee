"""Time-to-contact metrics for new applications, computed from the lending and call-center sources.

The call center's lead table has missing applications and incorrect timestamps, so it is reconciled with the lending
source before the metrics are computed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendpulse.dashboard.screens import CHART_DAYS, CONTACT_SCREEN, Edition
from lendpulse.dashboard.store import Dashboard, in_slot, restore
from lendpulse.functions.times import month_day_label
from lendpulse.jobs.lead_table import LEAD_TABLE, build_application_leads
from lendpulse.operators.joins import apart_from
from lendpulse.operators.rows import union_by_name
from lendpulse.plans.leads import lead_service_levels
from lendpulse.session import materialize, resolve_output_folder
from lendpulse.sources.named import Sources
from lendpulse.sources.schemas import CALL_CENTER, LENDING
from lendpulse.sources.tables import Table
from lendpulse.vocabulary import REPORTING_DATE

# Maps each series name to its column in the `lead_service_levels` output.
METRICS = {"minutes_to_contact": "mean_minutes", "same_day_percent": "same_day_percent"}


def publish_lead_service(sources: Sources, output: str, context: Edition) -> None:
    """Publish minutes to contact and the same-day contact rate to the dashboard at `output`.

    First overwrites `<output>/leads` with the call center's leads, upserting one lead per application in place of all
    leads with the same loan number. Neither source is modified. Both series are computed from that table and
    committed together. If a source fails, the dashboard is left unchanged. The job is idempotent.
    """
    lending = sources[LENDING]
    call_center = sources[CALL_CENTER]
    dashboard = Dashboard.open(lending.spark, output)
    leads = Table(
        lending.spark,
        f"{output}/{LEAD_TABLE}",
        derived={"received_at_day": "CAST(received_at AS DATE)"},
    )
    with lending.blamed_for("its applications could not be read"):
        applications = materialize(
            build_application_leads(
                lending.read("loans", ("loan_number", "applied_at"))
            )
        )
    with call_center.blamed_for("its leads could not be matched to its calls"):
        leads.overwrite(
            union_by_name(
                [
                    applications,
                    apart_from(
                        call_center.read("leads"), applications, ["loan_number"]
                    ),
                ]
            )
        )
        calls = context.reader(call_center)(
            "calls", "call_at", "peer_account", "params"
        )
        daily_metrics = materialize(
            lead_service_levels(
                leads.read(), calls, context.as_of, CHART_DAYS, context.terms
            )
        )

    def build_points(column: str) -> DataFrame:
        label = month_day_label(col("day"), context.contact_language)
        return daily_metrics.select("day", label, column).toDF("ord", "label", "value")

    dashboard.replace(
        union_by_name(
            in_slot(build_points(column), CONTACT_SCREEN, metric)
            for metric, column in METRICS.items()
        )
    )
    dashboard.write_document()


def run_fresh_lead_service_level(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish time-to-contact metrics for the last seven days' leads, and return the dashboard's points."""
    output = resolve_output_folder(spark, output, "lead-service")
    dashboard = restore(spark, folder, output)
    publish_lead_service(Sources.in_folder(spark, folder), output, Edition(as_of))
    return dashboard.points()
