"""Where jobs put the tables they write."""

from types import SimpleNamespace

import pytest

from lakeshelf.session import workspace


def session(master, **settings):
    """Stands in for a session, as tests have no cluster."""
    conf = {name.replace("_", "."): value for name, value in settings.items()}
    return SimpleNamespace(conf=SimpleNamespace(get=lambda name, *default: conf.get(name, *default)),
                           sparkContext=SimpleNamespace(master=master))


def test_clusters_need_a_shared_folder():
    assert workspace(session("yarn", spark_checkpoint_dir="/shared/"), "a").startswith("/shared/lakeshelf/a-")
    assert workspace(session("local[2]", spark_sql_warehouse_dir="/here"), "a").startswith("/here/lakeshelf/a-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace(session("spark://host:7077", spark_sql_warehouse_dir="/here"), "a")
