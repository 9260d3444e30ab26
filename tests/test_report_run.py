"""A whole report run writes its files, and nothing when no entity survives."""

import os

import pandas as pd
import pytest

from almanac import jobs, tables
from almanac.plans.report import REPORT_COLUMNS, run_indicator_report
from almanac.sources import sinks
from tests.conftest import data_root


def test_run_writes_the_report_and_its_coverage(spark, tmp_path):
    root, out = os.path.join(data_root(), "sf0.001"), str(tmp_path / "report")
    pages, catalog, rates = (tables.read_table(spark, root, t) for t in ("indicator_pages", "indicator_catalog", "fx_pages"))
    for _ in range(2):  # the second run replaces the first
        run = run_indicator_report(pages, catalog, rates, out)
    files = [x for x in os.listdir(out) if x.endswith(".csv")]
    assert run.written and len(files) == 1
    written = pd.read_csv(os.path.join(out, files[0]), keep_default_na=False)
    assert list(written.columns) == list(REPORT_COLUMNS) and len(written) == run.n_rows == run.report.count()
    order = list(zip(written["country"].str.encode("utf-8"), written["year"]))
    assert order == sorted(order) and len(written.drop_duplicates(["country", "countryiso3code"])) == run.n_entities
    assert run.coverage.count() == spark.read.option("header", True).csv(f"{out}_coverage").count() > 0


def test_run_without_entities_writes_nothing(spark, tmp_path):
    root, out = os.path.join(data_root(), "sf0.001"), str(tmp_path / "report")
    pages, catalog, rates = (tables.read_table(spark, root, t) for t in ("indicator_pages", "indicator_catalog", "fx_pages"))
    run = run_indicator_report(pages.where("http_status = 404"), catalog, rates, out)
    assert (run.written, run.n_rows, run.n_entities) == (False, 0, 0) and not os.listdir(tmp_path)
    assert jobs.indicator_report(spark, root).columns == list(REPORT_COLUMNS)


@pytest.mark.parametrize("job", [jobs.indicator_report, jobs.run_summary])
def test_no_task_writes_the_whole_report(spark, monkeypatch, job):
    join, parts = sinks._join_files, []
    monkeypatch.setattr(sinks, "_join_files", lambda spark, head, folder: (
        parts.append([os.path.getsize(os.path.join(folder, x)) for x in os.listdir(folder) if x.endswith(".csv")]), join(spark, head, folder)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        job(spark, os.path.join(data_root(), "sf0.001")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    report = parts[0]
    assert len(report) > 4 and max(report) < sum(report) / 2
