"""Check that independent build steps run concurrently."""

from threading import Barrier
from unittest.mock import patch

from starforge import build
from starforge.plans import mart
from starforge.quality import suite
from tests.helpers import checkout, write_sources


def test_assertions_run_concurrently_with_mart_build(spark, tmp_path, warehouse):
    start_barrier = Barrier(2, timeout=60)

    def patch_with_barrier(module, name):
        original = getattr(module, name)

        def wrapper(*args):
            start_barrier.wait()
            return original(*args)

        return patch.object(module, name, wrapper)

    with patch_with_barrier(mart, "mart_sales"), patch_with_barrier(
        suite, "results_by_kind"
    ):
        build(write_sources(spark, tmp_path, raw_events=[checkout()]), warehouse)
    assert warehouse.read("mart_sales").count() == 1
    assert warehouse.read("test_results").count() == 58
