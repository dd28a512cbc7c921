"""Jobs over the stored tables, compared with plain SQL statements of their results."""

import pytest
from pyspark.sql import functions as F

from veil.plans import loading, masking, releases, reports
from sqlcheck import assert_same

CHECKED = [
    (masking.suppress_names, masking.SUPPRESSED_NAMES_SQL),
    (masking.suppress_surnames_marker, masking.SURNAMES_MARKED_SQL),
    (masking.release_agreeing_gender, masking.AGREEING_GENDER_SQL),
    (masking.blur_patient_ids, masking.BLURRED_IDS_SQL),
    (masking.blur_surnames, masking.BLURRED_SURNAMES_SQL),
    (masking.tokenize_names, masking.TOKENIZED_NAMES_SQL),
    (masking.tokenize_names_salted, masking.SALTED_NAMES_SQL),
    (masking.scale_ages, masking.SCALED_AGES_SQL),
    (masking.bucket_ages, masking.BUCKETED_AGES_SQL),
    (masking.bucket_ages_floor, masking.FLOOR_BUCKETED_AGES_SQL),
    (masking.bucket_ages_bounds, masking.BOUNDED_AGES_SQL),
    (masking.join_patients_people, masking.JOINED_PATIENTS_PEOPLE_SQL),
    (masking.generalize_gender, masking.GENERALIZED_GENDER_SQL),
    (masking.generalize_residence, masking.GENERALIZED_RESIDENCE_SQL),
    (masking.generalize_city, masking.GENERALIZED_CITY_SQL),
    (masking.generalize_age, masking.GENERALIZED_AGE_SQL),
    (masking.swap_gender_codes, masking.SWAPPED_GENDER_SQL),
    (masking.recode_residences, masking.RECODED_RESIDENCE_SQL),
    (masking.recode_residences_or_null, masking.RECODED_RESIDENCE_OR_NULL_SQL),
    (masking.age_names_by_gender, masking.AGE_NAMES_SQL),
    (masking.infant_codes_by_period, masking.INFANT_CODES_SQL),
    (loading.outline_edges, loading.OUTLINE_EDGES_SQL),
    (loading.outline_ancestor_levels, loading.OUTLINE_ANCESTORS_SQL),
    (loading.lookup_maps, loading.LOOKUP_MAPS_SQL),
    (loading.conditional_rules, loading.CONDITIONAL_RULES_SQL),
    (loading.record_schemas, loading.RECORD_SCHEMAS_SQL),
    (masking.mean_ages, masking.MEAN_AGES_SQL),
    (masking.gender_sum_ages, masking.GENDER_SUM_AGES_SQL),
    (masking.microaggregate_ages, masking.MICROAGGREGATED_AGES_SQL),
    (masking.microaggregate_ages_merged, masking.MICROAGGREGATED_AGES_MERGED_SQL),
    (masking.quasi_group_sizes, masking.GROUP_SIZES_SQL),
    (masking.rank_patients, masking.RANKED_PATIENTS_SQL),
    (masking.closest_pairs_by_city, masking.CLOSEST_PAIRS_SQL),
    (masking.collapse_city_clusters, masking.COLLAPSED_CITIES_SQL),
    (releases.latest_patient_versions, releases.LATEST_VERSIONS_SQL),
    (releases.tokenized_linkage, releases.TOKENIZED_LINKAGE_SQL),
    (releases.k_anonymous_sorted, releases.K_ANONYMOUS_SORTED_SQL),
    (reports.reidentification_report, reports.REIDENTIFICATION_SQL),
    (reports.l_diversity_report, reports.L_DIVERSITY_SQL),
    (reports.repeated_people, reports.REPEATED_PEOPLE_SQL),
    (reports.outline_coverage, reports.OUTLINE_COVERAGE_SQL),
    (releases.names_release, releases.NAMES_RELEASE_SQL),
    (releases.patient_release, releases.PATIENT_RELEASE_SQL),
    (releases.age_bounds_release, releases.AGE_BOUNDS_RELEASE_SQL),
    (releases.reset_policy, releases.RESET_POLICY_SQL),
    (releases.upsert_masked_release, releases.MASKED_RELEASE_SQL),
    (releases.k_anonymous_keep_time, releases.K_ANONYMOUS_KEEP_TIME_SQL),
    (releases.k_anonymous_keep_time_gender, releases.K_ANONYMOUS_KEEP_TIME_GENDER_SQL),
    (releases.k_anonymous_rows, releases.K_ANONYMOUS_ROWS_SQL),
    (reports.suppression_report, reports.SUPPRESSION_LOSS_SQL),
    (loading.export_release_csv, loading.RELEASE_CSV_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_generalize_jobs(spark, small_dir):
    gender = {r.gender for r in masking.generalize_gender(spark, small_dir).collect()}
    assert gender <= {"Any", "****", None}
    res = masking.generalize_residence(spark, small_dir)
    src = spark.read.parquet(f"{small_dir}/patients.parquet")
    assert res.count() == src.count()
    regions = {r.residence for r in res.collect()}
    assert "****" in regions and all(r is None or not r.isdigit() for r in regions)
    ages = {r.age for r in masking.generalize_age(spark, small_dir).collect()}
    assert "20-24" in ages and all(a is None or a == "****" or "-" in a for a in ages)


def test_substitute_jobs(spark, small_dir):
    src = spark.read.parquet(f"{small_dir}/patients.parquet")
    out = masking.swap_gender_codes(spark, small_dir)
    pairs = {(a.gender, b.gender) for a, b in zip(src.orderBy("id", "arrived_at").collect(),
                                                  out.orderBy("id", "arrived_at").collect())}
    for before, after in pairs:
        expected = {"F": "M", "M": "F"}.get(before, before)
        assert after == expected
    nulls = masking.recode_residences_or_null(spark, small_dir)
    assert nulls.count() == src.count()
    kept = masking.recode_residences(spark, small_dir)
    assert kept.filter(F.col("residence") == "****").count() == src.filter(F.col("residence") == "****").count()


def test_substitute_by_rules(spark, small_dir):
    out = masking.age_names_by_gender(spark, small_dir)
    assert out.schema["age"].dataType.simpleString() == "string"
    assert out.filter(F.col("age").rlike("^[A-Za-z]")).count() > 0
    infants = masking.infant_codes_by_period(spark, small_dir)
    assert infants.filter(F.col("age").startswith("INF-")).count() > 0


def test_loaders(spark, small_dir):
    assert {r.dataset for r in loading.rejected_record_schemas(spark, small_dir).collect()} == {"legacy", "short_types"}
    assert {r.outline for r in loading.rejected_outlines(spark, small_dir).collect()} == {"bad_two_roots", "bad_repeat"}
    assert [r.map for r in loading.rejected_maps(spark, small_dir).collect()] == ["city_alias"]
    anc = loading.outline_ancestor_levels(spark, small_dir)
    edges = loading.outline_edges(spark, small_dir)
    assert anc.count() == edges.agg(F.sum(F.col("depth") + 1)).first()[0]
    assert edges.filter(F.col("parent").isNull()).count() == edges.select("outline").distinct().count()


def test_ingest_partitions_every_intake_line(spark, small_dir):
    parsed = loading.ingest_intake_csv(spark, small_dir)
    bad = loading.ingest_intake_quarantine(spark, small_dir)
    lines = spark.read.parquet(f"{small_dir}/record_lines.parquet").filter(F.col("file").startswith("intake/"))
    assert parsed.count() + bad.count() == lines.count()
    lenient = loading.ingest_export_csv(spark, small_dir)
    assert lenient.filter(F.col("line_no") == 1).count() == 0


def test_script_releases(spark, small_dir):
    names = releases.names_release(spark, small_dir)
    assert {r.name for r in names.collect()} == {"****"} and {r.surname for r in names.collect()} == {"****"}
    rel = releases.patient_release(spark, small_dir)
    assert rel.columns == ["id", "gender", "age", "residence", "time", "empty"]
    assert all(r.time is None or len(r.time) == 64 for r in rel.collect())
    reset = releases.reset_policy(spark, small_dir)
    src = spark.read.parquet(f"{small_dir}/patients.parquet")
    assert reset.exceptAll(src).count() == 0 and src.exceptAll(reset).count() == 0


def test_k_anonymous_releases(spark, small_dir):
    n = releases.latest_patient_versions(spark, small_dir).count()
    for job in (releases.k_anonymous_keep_time, releases.k_anonymous_keep_time_gender, releases.k_anonymous_greedy,
                releases.k_anonymous_greedy_keep_time):
        out = job(spark, small_dir)
        assert out.agg(F.sum("size")).first()[0] == n
        assert out.agg(F.min("size")).first()[0] >= 3
    periods = {r.time for r in releases.k_anonymous_greedy_keep_time(spark, small_dir).collect()}
    latest = releases.latest_patient_versions(spark, small_dir)
    if latest.groupBy("time").count().agg(F.min("count")).first()[0] >= 3:
        assert "****" not in periods
    rows = releases.k_anonymous_rows(spark, small_dir)
    assert rows.count() == n
    counts = rows.groupBy("gender", "age", "residence", "time").count()
    assert counts.agg(F.min("count")).first()[0] >= 3


def test_reports(spark, small_dir):
    lattice = reports.lattice_report(spark, small_dir).collect()
    assert len(lattice) == 16
    below = {(r.age_level, r.residence_level): r.rows_below_k for r in lattice}
    for (a, r), v in below.items():
        if a < 3:
            assert below[(a + 1, r)] <= v
        if r < 3:
            assert below[(a, r + 1)] <= v
    loss = reports.suppression_report(spark, small_dir).collect()
    assert sorted(r.column_name for r in loss) == ["age", "gender", "residence", "time"]
