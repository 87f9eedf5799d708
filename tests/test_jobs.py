"""The three report jobs write every side output they promise."""

from __future__ import annotations

import glob
import json
import os

from pyspark.ml import PipelineModel

from tarmac.plans import models, network, routes
from tarmac.session import latest_run


def _local(path: str) -> str:
    return path.replace("file:", "")


def test_network_job_writes_graph_and_map_outputs(spark, small_dir):
    top = network.airport_network_report(spark, small_dir).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    out = latest_run(spark, "airport_network_report", small_dir, "top_ranked_airports/_SUCCESS")
    for name in ["vertices", "edges", "graph_size", "edges_without_vertex", "route_map_data", "top_ranked_airports"]:
        assert (name == "edges_without_vertex") or spark.read.parquet(f"{out}/{name}").count() > 0
    size = spark.read.parquet(f"{out}/graph_size").first()
    assert size.vertices == spark.read.parquet(f"{out}/vertices").count()
    assert size.edges == spark.read.parquet(f"{out}/edges").count()
    docs = glob.glob(os.path.join(_local(out), "node_link_json", "origin=PHL", "*.txt"))
    text = "".join(open(p, encoding="utf-8").read() for p in docs).strip()
    parsed = json.loads(text)
    assert set(parsed) == {"nodes", "links"} and parsed["nodes"]


def test_edges_graphs_and_map_rows_are_written(spark, small_dir):
    for query, name in [(routes.flight_edges, "edges"), (network.route_map_data, "route_map_data")]:
        returned = query(spark, small_dir).count()
        out = latest_run(spark, query.__name__, small_dir, f"{name}/_SUCCESS")
        assert spark.read.parquet(f"{out}/{name}").count() == returned > 0
    documents = {r["origin"]: r["document"] for r in network.node_link_export(spark, small_dir).collect()}
    out = latest_run(spark, "node_link_export", small_dir, "node_link_json/_SUCCESS")
    assert {r["origin"]: r["value"] for r in spark.read.text(f"{out}/node_link_json").collect()} == documents


def test_ranking_job_writes_route_rankings(spark, small_dir):
    report = routes.delay_ranking_report(spark, small_dir).collect()
    assert len(report) == 10 and all(r.carrier_name is not None for r in report)
    out = latest_run(spark, "delay_ranking_report", small_dir, "top_delay_carriers/_SUCCESS")
    assert spark.read.parquet(f"{out}/top_routes").count() == 20
    assert spark.read.parquet(f"{out}/delayed_from_SFO").where("src <> 'SFO' OR delay <= 0").count() == 0
    assert spark.read.parquet(f"{out}/route_mean_delay_ATL").where("src <> 'ATL'").count() == 0
    assert spark.read.parquet(f"{out}/delayed_route_counts_PHL").where("src <> 'PHL'").count() == 0


def test_model_job_saves_winner_and_reports(spark, small_dir):
    board = models.delay_model_selection(spark, small_dir).collect()
    assert [r.candidate for r in board] == [0, 1, 2, 3]
    chosen = [r for r in board if r.chosen]
    assert len(chosen) == 1 and chosen[0].mean_r2 == max(r.mean_r2 for r in board)
    out = latest_run(spark, "delay_model_selection", small_dir, "model/metadata/_SUCCESS")
    model = PipelineModel.load(f"{out}/model")
    assert len(model.stages) >= 2
    assert spark.read.parquet(f"{out}/predictions").count() > 0
    metrics = spark.read.parquet(f"{out}/metrics").collect()
    assert sorted((r.model, r.split) for r in metrics) == [
        ("baseline", "test"), ("baseline", "train"), ("winner", "test"), ("winner", "train")]
