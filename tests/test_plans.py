"""Physical plans: filters and nested fields reach the scan, unused columns are pruned,
and aggregation is partial before the shuffle."""

from __future__ import annotations

from assetlens.plans import equipment as E
from assetlens.plans import ingest as I
from assetlens.plans import usage as U


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def scan_of(plan: str, table: str) -> str:
    for block in plan.split("\n\n"):
        if f"{table}.parquet" in block and "Scan parquet" in block:
            return block
    raise AssertionError(f"no scan of {table}")


def test_cost_report_pushes_date_and_nested_pipeline_filters(spark, sf_dir, capsys):
    plan = plan_of(U.etl_cost(spark, sf_dir), capsys)
    usage = scan_of(plan, "billing_usage")
    assert "GreaterThanOrEqual(usage_date" in usage
    assert "usage_metadata.dlt_pipeline_id" in usage
    assert "record_id" not in usage.split("ReadSchema")[1]  # unused columns are not read
    prices = scan_of(plan, "list_prices")
    assert "IsNull(price_end_time)" in prices


def test_work_order_summary_aggregates_partially_before_the_shuffle(spark, sf_dir, capsys):
    plan = plan_of(E.work_order_summary(spark, sf_dir), capsys)
    head = plan.split("\n\n")[0]
    lines = [ln.strip(" :+-") for ln in head.splitlines()]
    exchange = next(i for i, ln in enumerate(lines) if ln.startswith("Exchange"))
    assert any(ln.startswith("HashAggregate") for ln in lines[exchange + 1:])  # map-side partial aggregate
    assert "description" not in scan_of(plan, "work_orders").split("ReadSchema")[1]


def test_file_audit_never_reads_contents(spark, sf_dir, capsys):
    plan = plan_of(I.audit_files(spark, sf_dir), capsys)
    schema = scan_of(plan, "doc_files").split("ReadSchema")[1]
    assert "content" not in schema and "StartsWith(path" in scan_of(plan, "doc_files")


def _ancestors(tree: list[str], index: int) -> list[str]:
    """Operator names above line ``index`` of a formatted plan tree, nearest first."""
    def depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :|+-"))
    out, level = [], depth(tree[index])
    for line in reversed(tree[:index]):
        if depth(line) < level:
            out.append(line.strip(" :|+-").split(" (")[0])
            level = depth(line)
    return out


def test_maintenance_view_aggregates_work_orders_before_any_join(spark, sf_dir, capsys):
    plan = plan_of(E.maintenance_insights(spark, sf_dir), capsys)
    blocks = plan.split("\n\n")
    tree = blocks[0].splitlines()
    node = next(b for b in blocks if "work_orders.parquet" in b and "Scan parquet" in b)
    node_id = node.split(")")[0].strip("(")
    line = next(i for i, ln in enumerate(tree) if ln.rstrip().endswith(f"({node_id})"))
    above = _ancestors(tree, line)
    first_join = next(i for i, name in enumerate(above) if "Join" in name)
    between = above[:first_join]
    assert between.count("HashAggregate") == 2 and "Exchange" in between
