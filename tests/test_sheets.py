"""Free-layout sheet jobs against their DuckDB statements, plus the cardinality bound."""

import pytest

from churnkit.plans import sheets
from tests.conftest import assert_same, duck

CASES = [
    (sheets.sheet_cells_typed, sheets.SHEET_CELLS_TYPED_SQL),
    (sheets.detect_target, sheets.DETECT_TARGET_SQL),
    (sheets.classify_columns, sheets.CLASSIFY_COLUMNS_SQL),
    (sheets.identity_columns, sheets.IDENTITY_COLUMNS_SQL),
    (sheets.clean_sheets, sheets.CLEAN_SHEETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_root", "odd_root"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("which", ["sf_root", "odd_root"])
def test_cardinality_within_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    exact = dict(((r[0], r[1]), r[2]) for r in duck(root).sql(
        sheets.SHEET_STATS_SQL + " SELECT sheet_id, column_name, n_distinct FROM stats").fetchall())
    got = {(r.sheet_id, r.column_name): r.approx_distinct
           for r in sheets.approx_column_cardinality(spark, root).collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        allowed = 1 if e < 20 else 0.05 * e
        assert abs(got[k] - e) <= allowed, (k, got[k], e)
        if e <= 20:
            assert got[k] <= 20 + allowed


def test_target_override(spark, sf_root):
    from churnkit.operators import sheets as ops
    from churnkit.sources.tables import Tables
    stats = ops.column_stats(ops.typed_cells(Tables(spark, sf_root).upload_cells))
    first = stats.select("sheet_id").distinct().orderBy("sheet_id").first().sheet_id
    forced = spark.createDataFrame([(first, " nom")], "sheet_id long, target string")
    got = {r.sheet_id: r for r in ops.detect_target(stats, forced).collect()}
    plain = {r.sheet_id: r for r in ops.detect_target(stats).collect()}
    assert got[first].target == "nom" and got[first].method == "override"
    assert all(got[k] == plain[k] for k in plain if k != first)
    roles = {r.column_name for r in ops.classify_columns(stats, ops.detect_target(stats, forced)).collect()
             if r.sheet_id == first}
    assert "nom" not in roles


# Made-up sheets: (sheet, account, columns, lines).
SHEETS = [
    (1, "old", ["client_id", "visits", "plan", "inactif"], [[str(i), i, "a", i % 2] for i in range(80)]),
    (2, "old", ["client_id", " visits", "plan", "churned"],
     [[f" k{i}", None if i == 3 else f"{i},5", ["gold", "Gold", "tin", None][i % 4], ["oui", "NON", "non ", None][i % 4]] for i in range(120)]),
    (3, "few", ["score", "left"], [[i, "yes" if i % 2 else "no"] for i in range(49)]),
    (4, "one", ["score", "churn"], [[i, "no"] for i in range(60)]),
    (5, "none", ["email", "churn"], [[f"x{i}", i % 2] for i in range(60)]),
]


@pytest.fixture(scope="module")
def sheet_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("sheets"))
    cells = [(sheet, account, row + 1, col + 1, name, None if line[col] is None else str(line[col]))
             for sheet, account, names, lines in SHEETS for row, line in enumerate(lines) for col, name in enumerate(names)]
    spark.createDataFrame(cells + cells[::9], "sheet_id long, account_email string, row_no long, col_no int, column_name string, cell string") \
        .write.parquet(f"{root}/upload_cells.parquet")
    # Sheet 6 is newer but has no line.
    spark.createDataFrame([(s[0], s[1]) for s in SHEETS] + [(6, "old")], "sheet_id long, account_email string") \
        .selectExpr("*", "TIMESTAMP_NTZ'2024-01-01 00:00:00' AS uploaded_at").write.parquet(f"{root}/sheet_uploads.parquet")
    return root


def test_made_up_sheets_match_sql(spark, sheet_root):
    assert_same(sheets.clean_sheets(spark, sheet_root), duck(sheet_root), sheets.CLEAN_SHEETS_SQL)
    audit = {r.sheet_id: r for r in spark.read.parquet(sheets.output_path(spark, sheet_root, "tables", "sheet_audit")).collect()}
    assert (audit[2].n_lines, audit[2].n_dropped, audit[2].dropped_columns) == (120, 60, ["client_id"])
    assert {f.feature: f.number or f.text for f in audit[2].fills} == {"visits": 60.5, "plan_gold": "Gold", "plan_tin": "Gold"}


def test_cells_and_fitted_sheets_are_not_broadcast(spark, sheet_root):
    from churnkit.operators import sheet_cleaner, sheets as ops
    typed = ops.typed_cells(sheets.Tables(spark, sheet_root).upload_cells)
    stats = ops.column_stats(typed)
    targets = ops.detect_target(stats)
    fit = lambda columns: sheet_cleaner.fit_sheets(typed, stats, targets, ops.classify_columns(stats, targets), columns)
    fitted = sheets._cleaned(spark, sheet_root).fitted
    plan = sheet_cleaner.sheet_lines(typed, fitted)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    # Cells stand left of the join with their columns: no join may broadcast its left side.
    assert "BuildLeft" not in fit(10)._jdf.queryExecution().executedPlan().toString()


def test_newest_sheets_are_scored_or_refused(spark, sheet_root):
    rows = sheets.score_sheets_job(spark, sheet_root).orderBy("row_no").collect()
    assert [(r.sheet_id, r.row_no) for r in rows] == [(2, i + 1) for i in range(120)]
    assert all(0 <= r.churn_proba <= 1 for r in rows)
    assert [r.churn for r in rows[:4]] == [1, 0, None, None] and [tuple(i) for i in rows[7].identity] == [("client_id", "k7")]
    refused = spark.read.parquet(sheets.output_path(spark, sheet_root, "tables", "refused_sheets")).collect()
    assert {r.sheet_id: r.reason for r in refused} == {3: "too few labelled lines", 4: "one label only", 5: "no features"}
