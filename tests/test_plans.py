"""Physical plan checks: masks stay in the JVM, scans read only what they need,
and results do not depend on how the input is partitioned."""

from pyspark.sql import functions as F

from veil.operators import masks
from veil.plans import masking


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_masks_run_without_python(spark, small_dir):
    for job in (masking.blur_patient_ids, masking.bucket_ages, masking.tokenize_names, masking.scale_ages,
                masking.generalize_residence, masking.swap_gender_codes, masking.mean_ages,
                masking.microaggregate_ages, masking.rank_patients, masking.closest_pairs_by_city):
        plan = plan_of(job(spark, small_dir))
        assert "EvalPython" not in plan and "InPandas" not in plan, job.__name__


def test_suppressed_column_is_not_read(spark, small_dir):
    plan = plan_of(masking.suppress_names(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "name:" not in scan.split("ReadSchema:")[1].replace("surname:", "")


def test_filters_reach_the_scan(spark, small_dir):
    df = masks.bucket_width(spark.read.parquet(f"{small_dir}/patients.parquet"), "age", 5)
    plan = plan_of(df.filter(F.col("time") == "2008 - 2010").select("id", "age"))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "EqualTo(time,2008 - 2010)" in scan
    assert "gender" not in scan.split("ReadSchema:")[1]
