"""Dashboard tables and staging from child tables, over the sample tables."""

from railstats.jobs import marts
from railstats.plans import reports


def rows(df):
    return sorted(map(str, df.collect()))


def test_staging_from_child_tables_equals_staging_from_arrays(spark, sample):
    staged, plain = marts.stage_from_child_tables(spark, sample), marts.stage_announcements(spark, sample)
    assert staged.columns == plain.columns and rows(staged) == rows(plain)


def test_dashboard_has_every_choice_of_day(spark, sample):
    built = {(r["report"], r["day"]): r["n_rows"] for r in marts.build_dashboard(spark, sample).collect()}
    passages = marts.passage_facts(spark, sample)
    days = [str(r[0]) for r in reports.operating_days(passages).collect()]
    assert {d for report, d in built if report == "departure_board"} == {*days, "%"} == {d for report, d in built if report == "train_counts"}
    assert all(built["train_counts", d] == 1 for d in [*days, "%"])
    assert sum(built["departure_board", d] for d in days) == built["departure_board", "%"] == reports.departure_board(passages).count()
    assert built["operating_days", "%"] == len(days) and len({report for report, _ in built}) == 9
