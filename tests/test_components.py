import random
from pathlib import Path
from urllib.parse import urlparse

from tickerlens.operators.components import connected_components
from tickerlens.session import checkpoint_dir


def test_a_long_chain_and_a_hub_are_one_component_each(spark):
    names = [f"n{i:03}" for i in range(300)]
    order = random.Random(1).sample(names, 300)
    chain = list(zip(order, order[1:]))
    hub = [("m", f"h{i}") for i in range(200)] + [("m", "m")]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain + hub, "src string, dst string")).collect()}
    assert found == {n: "n000" for n in names} | {f"h{i}": "h0" for i in range(200)} | {"m": "h0"}


def test_no_links_give_no_nodes(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_few_links_are_written_to_few_files(spark):
    folder = Path(urlparse(checkpoint_dir(spark)).path)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "20"}
    old, before = {k: spark.conf.get(k) for k in settings}, set(folder.glob("rdd-*"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert connected_components(spark.createDataFrame([(n, n + 1) for n in range(50)], "src long, dst long")).count() == 51
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    files = sorted(len(list(d.glob("part-*"))) for d in set(folder.glob("rdd-*")) - before)
    assert len(files) > 2 and set(files[:-1]) == {1}
