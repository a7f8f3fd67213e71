"""Tests that hosts are parsed per distinct site rather than per purchase."""

from itertools import product

from starforge.functions.urls import extract_host
from starforge.plans.staging import stage_store_hosts
from starforge.sources.scratch import materialize
from tests.helpers import assert_same_rows, make_df, explain_plan


def test_hosts_are_parsed_after_deduplicating_sites(spark):
    # The URLs are synthetic.
    schemes = ["", " ", "/", "//", "https://", "\thttp://", "file://", " file://"]
    hosts = ["", "a.example", "me@B.example:80", "é.example "]
    paths = ["", " ", "/", "/x/y/z ", "?to=http://c.example/x", "#/a@b/c/d"]
    urls = [None, *map("".join, product(schemes, hosts, paths))]
    rows = [(str(index), url) for index, url in enumerate(urls)]
    purchases_df = materialize(
        make_df(spark, "store_id string, current_url string", rows * 2)
    )
    purchase_hosts_df = purchases_df.selectExpr(
        "store_id", f"{extract_host('current_url')} AS domain"
    )
    plan = explain_plan(stage_store_hosts(purchases_df))
    assert plan.index(") Exchange") < plan.index("regexp_extract")
    assert_same_rows(
        stage_store_hosts(purchases_df), purchase_hosts_df.dropna().distinct()
    )
