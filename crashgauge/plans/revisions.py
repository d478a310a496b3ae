"""Query plans for applying report revisions to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from crashgauge.jobs.revisions import merge_updates, update_model_input
from crashgauge.plans.inputs import load_history_and_weather_groups
from crashgauge.plans.shared_sql import USABLE_HISTORY_SQL, model_input_sql
from crashgauge.schema import REPORT_COLUMNS
from crashgauge.sources.folders import create_scratch_folder
from crashgauge.sources.tables import load_table


def merge_accident_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge revised, new and withdrawn reports into the stored history and return the result."""
    updates = load_table(spark, data_dir, "accident_updates")
    return merge_updates(
        load_table(spark, data_dir, "accidents"),
        updates,
        create_scratch_folder(spark, "history"),
    )


MERGE_ACCIDENT_UPDATES_SQL = f"""
WITH latest AS (
    SELECT DISTINCT ON (accident_id) * FROM accident_updates ORDER BY revised_at DESC, update_id DESC
)
SELECT accident_id, update_id, {", ".join(REPORT_COLUMNS)} FROM latest WHERE NOT withdrawn
UNION ALL
SELECT accident_id, NULL, {", ".join(REPORT_COLUMNS)} FROM accidents ANTI JOIN latest USING (accident_id)
"""


def refresh_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply updates to the stored model input and return the added, changed and removed rows."""
    accidents, weather_groups = load_history_and_weather_groups(spark, data_dir)
    updates = load_table(spark, data_dir, "accident_updates")
    return update_model_input(
        accidents, updates, weather_groups, create_scratch_folder(spark, "refresh")
    )


REFRESH_MODEL_INPUT_SQL = f"""
SELECT accident_id,
       CASE WHEN earlier.label IS NULL THEN 'added' WHEN later.label IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       later.* EXCLUDE (accident_id)
FROM {USABLE_HISTORY_SQL} earlier
FULL JOIN {model_input_sql(f"({MERGE_ACCIDENT_UPDATES_SQL})", "accident_id")} later USING (accident_id)
WHERE earlier IS DISTINCT FROM later
"""
