"""Test the viewing review and weekend t-test against reference SQL and reference statistics."""

from collections import Counter, defaultdict

import pytest

from tallyhouse.errors import MissingInputError
from tallyhouse.plans.viewing import queries, sql
from tallyhouse.plans.viewing.parsing import read_exports
from tallyhouse.plans.viewing.personal import REVIEW_TABLE, review_export
from tallyhouse.plans.viewing.report import publish_review
from tallyhouse.sources.files import CsvLayout, store
from tallyhouse.sources.reports import ReportStore
from tallyhouse.sources.tables import load_table
from tests.support import plain_statistics
from tests.support.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.support.folders import read_table, write_tables


def _query_by_viewer(data_dir, statement):
    rows_by_viewer = defaultdict(list)
    for viewer_id, *values in run_sql(data_dir, statement)[1]:
        rows_by_viewer[viewer_id].append(values)
    return rows_by_viewer


def _expected_weekend_t_tests(data_dir):
    return {
        viewer_id: plain_statistics.welch(
            *(
                [views for _, views, is_weekend in days if is_weekend == flag]
                for flag in (True, False)
            )
        )
        for viewer_id, days in _query_by_viewer(
            data_dir, sql.VIEWING_DAILY_ACTIVITY
        ).items()
    }


def test_weekend_t_test_matches_reference(spark, data_dir):
    expected = [
        (viewer_id, *result)
        for viewer_id, result in _expected_weekend_t_tests(data_dir).items()
    ]
    assert_same_rows(queries.viewing_weekend_ttest(spark, data_dir), expected)


def test_summary_matches_component_queries(spark, data_dir):
    spans, binges, weekday_tests = (
        _query_by_viewer(data_dir, statement)
        for statement in (
            sql.VIEWING_DATE_SPANS,
            sql.VIEWING_BINGES,
            sql.VIEWING_WEEKDAY_CHI2,
        )
    )
    weekend_tests = _expected_weekend_t_tests(data_dir)
    expected = []
    for viewer_id, rows in _query_by_viewer(
        data_dir, sql.VIEWING_CLASSIFY_TITLES
    ).items():
        category_counts = Counter(category for *_, category in rows)
        show_counts = Counter(show for *_, show, _ in rows if show)
        p_values = (None, None)
        if viewer_id in weekend_tests:
            p_values = (weekend_tests[viewer_id][-1], weekday_tests[viewer_id][0][-1])
        expected.append(
            (
                viewer_id,
                len(rows),
                *(
                    category_counts[category]
                    for category in ("series", "film", "unknown")
                ),
                len(show_counts),
                max(sorted(show_counts), key=show_counts.get, default=None),
                spans[viewer_id][0][-1],
                len(binges[viewer_id]),
                *p_values,
                *(None if p is None else p < 0.05 for p in p_values),
            )
        )
    assert_same_rows(queries.viewing_report(spark, data_dir), expected)


def test_review_detail_tables_match_reference_sql(spark, sample_dir, tmp_path):
    history_df = load_table(spark, sample_dir, "viewing_history")
    tables = publish_review(history_df, ReportStore(spark, str(tmp_path)))
    top_binges_sql = f"SELECT * FROM ({sql.VIEWING_BINGE_DAYS}) WHERE place <= 5"
    assert_matches_sql(tables["top_titles"], sample_dir, sql.VIEWING_TOP_TITLES)
    assert_matches_sql(tables["top_binges"], sample_dir, top_binges_sql)
    assert_matches_sql(tables["calendar"], sample_dir, sql.VIEWING_CALENDAR_PER_VIEWER)


def test_exports_partitioned_by_viewer_retain_rows_with_invalid_dates(spark, tmp_path):
    partition_dir = tmp_path / "exports" / "viewer_id=7"
    partition_dir.mkdir(parents=True)
    lines = [
        "Title,Date",
        '"달빛: 1화","3/7/24"',
        '"Harbor","2/30/24"',
        '"Harbor","2/30/24"',
    ]
    (partition_dir / "history.csv").write_text("\n".join(lines), encoding="utf-8")

    history_df = read_exports(
        spark, str(tmp_path / "exports"), CsvLayout(check_header=False)
    )
    tables = publish_review(history_df, ReportStore(spark, str(tmp_path / "reviews")))

    assert_same_rows(tables["unreadable_dates"], [(7, "Harbor", "2/30/24", 2)])
    assert tables["summary"].select(
        "viewer_id", "series_views", "span_days"
    ).first() == (7, 3, 0)


def test_single_export_review_matches_component_queries(spark, data_dir, tmp_path):
    views = [
        (1, row["title"], row["view_date"])
        for row in read_table(data_dir, "viewing_history")
    ]
    single_viewer_dir = write_tables(tmp_path / "tables", viewing_history=views)
    history_df = load_table(spark, single_viewer_dir, "viewing_history")
    store(
        history_df.drop("viewer_id").toDF("Title", "Date"),
        str(tmp_path / "export"),
        "csv",
    )

    def query_rows(statement):
        return sorted(_query_by_viewer(single_viewer_dir, statement)[1], key=repr)

    classified = query_rows(sql.VIEWING_CLASSIFY_TITLES)
    binges = query_rows(sql.VIEWING_BINGE_DAYS)
    category_counts = Counter(category for *_, category in classified)
    _, calendar = run_sql(single_viewer_dir, sql.VIEWING_CALENDAR_MATRIX)
    sections = {
        "kpi": {
            "views": len(views),
            "span_days": max(
                (row[-1] for row in query_rows(sql.VIEWING_DATE_SPANS)), default=None
            ),
            "binges": len(binges),
            "distinct_titles": len({show for *_, show, _ in classified if show}),
        },
        "category": {
            category: category_counts[category]
            for category in ("series", "film", "unknown")
        },
        "year": {
            str(year): count for year, count in query_rows(sql.VIEWING_YEARLY_COUNTS)
        },
        "weekday": {name: count for _, name, *_, count in sorted(calendar)},
    }
    stat_tests = [
        _expected_weekend_t_tests(single_viewer_dir).get(1),
        *(query_rows(sql.VIEWING_WEEKDAY_CHI2) or [None]),
    ]
    expected = [
        *(
            (section, position, label, None, value, None)
            for section, metrics in sections.items()
            for position, (label, value) in enumerate(metrics.items(), 1)
        ),
        *(
            ("test", position, label, None, None, result and result[-1])
            for position, label, result in zip(
                (1, 2), ("weekend_p", "weekday_p"), stat_tests
            )
        ),
        *(("title", *row, None) for row in query_rows(sql.VIEWING_TOP_TITLES)),
        *(
            ("binge", rank, show, str(day), count, None)
            for show, day, count, rank in binges
            if rank <= 5
        ),
    ]
    assert_same_rows(
        review_export(spark, f"{tmp_path}/export", f"{tmp_path}/out"), expected
    )


def test_export_review_history_retains_every_run(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    output_dir = str(tmp_path / "out")
    with pytest.raises(MissingInputError):
        review_export(spark, str(export_path), output_dir)
    export_path.write_text("Title,Date\nHarbor,3/7/24\nHarbor,3/7/23\nMeadow,3/8/24\n")
    for top_n in (1, 2):
        review_export(
            spark,
            str(export_path),
            output_dir,
            top=top_n,
            stamp=f"2026030{top_n}_090000",
        )
    report_store = ReportStore(spark, output_dir)
    title_counts_df = (
        report_store.history(REVIEW_TABLE)
        .where("section = 'title'")
        .groupBy("run_stamp")
        .count()
    )
    assert_same_rows(title_counts_df, [("20260301_090000", 1), ("20260302_090000", 2)])
    assert report_store.history("calendar").count() == 14
