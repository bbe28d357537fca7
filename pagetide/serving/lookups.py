"""Batch page, user and domain lookups, resolved by joining requests to the serving tables.

An invalid argument never fails the job. Each response includes an HTTP status code.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, size, when

from pagetide.functions.json_text import json_object
from pagetide.functions.parsing import parse_id_argument
from pagetide.operators.joins import (
    fits_broadcast,
    skew_aware_join,
    skew_aware_chunked_join,
    materialize_for_size_stats,
)
from pagetide.serving import views

OK = 200
NOT_FOUND = 404
INVALID = 422


class LookupResponses(NamedTuple):
    """One response DataFrame per endpoint, joined to requests on the ``key`` column."""

    page: DataFrame
    user: DataFrame
    domain: DataFrame

    @classmethod
    def of(cls, pages: DataFrame, users: DataFrame) -> LookupResponses:
        """Build responses for every lookup key in the serving tables."""
        return cls(
            _build_page_responses(pages),
            _build_user_responses(users),
            _build_domain_responses(pages),
        )


def answer_page_lookups(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the page ID, URL, title and namespace for each ``page`` request."""
    return _join_page_responses(
        parse_lookup_requests(requests, "page"), _build_page_responses(pages)
    )


def answer_user_lookups(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return the IDs of all pages the user created, newest first, for each ``user`` request."""
    parsed_requests = parse_lookup_requests(requests, "user")
    if not fits_broadcast(users):
        requested_ids = materialize_for_size_stats(
            parsed_requests.selectExpr("key AS id").distinct()
        )
        users = skew_aware_join(
            users, requested_ids, ["id"], ["ingest_ts"], "left_semi"
        )
    return _join_user_responses(parsed_requests, _build_user_responses(users))


def answer_domain_lookups(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the page count for each ``domain`` request. Domain names must match exactly."""
    return _join_domain_responses(
        parse_lookup_requests(requests, "domain"),
        materialize_for_size_stats(_build_domain_responses(pages)),
    )


def answer_as_json(requests: DataFrame, answers: LookupResponses) -> DataFrame:
    """Return a ``status`` for each request to any endpoint, with a JSON ``body`` if it is 200."""
    endpoint_responses = (
        _join_page_responses(parse_lookup_requests(requests, "page"), answers.page),
        _join_user_responses(parse_lookup_requests(requests, "user"), answers.user),
        _join_domain_responses(
            parse_lookup_requests(requests, "domain"), answers.domain
        ),
    )
    unknown_endpoint_responses = requests.filter(
        f"endpoint NOT IN {LookupResponses._fields}"
    ).selectExpr("request_id", f"{NOT_FOUND} AS status", "string(NULL) AS body")
    return reduce(
        DataFrame.unionByName,
        map(_with_body, endpoint_responses),
        unknown_endpoint_responses,
    )


def parse_lookup_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    """Filter requests to one endpoint and parse each lookup ``key``, which is null if invalid."""
    key = parse_lookup_key(endpoint).alias("key")
    return requests.filter(f"endpoint = '{endpoint}'").select("request_id", key)


def parse_lookup_key(endpoint: str) -> Column:
    """Parse the ``argument`` column into the endpoint's lookup key, or null if invalid."""
    return (
        expr("nullif(argument, '')")
        if endpoint == "domain"
        else parse_id_argument("argument")
    )


def status_sql(match_column: str) -> str:
    """Build the ``status`` SQL: 422 if ``key`` is null, 404 if ``match_column`` is, else 200."""
    return f"IF(key IS NULL, {INVALID}, IF({match_column} IS NULL, {NOT_FOUND}, {OK})) AS status"


def _build_page_responses(pages: DataFrame) -> DataFrame:
    return views.deduplicate_pages_by_id(pages).selectExpr(
        "id AS key", "id", "url", "title", "namespace"
    )


def _build_user_responses(users: DataFrame) -> DataFrame:
    return views.collect_page_list_chunks(users).withColumnRenamed("id", "key")


def _build_domain_responses(pages: DataFrame) -> DataFrame:
    return views.count_pages_by_domain(pages).selectExpr("domain AS key", "*")


def _join_page_responses(parsed_requests: DataFrame, answers: DataFrame) -> DataFrame:
    return _with_status(
        skew_aware_join(parsed_requests, answers, ["key"], ["request_id"]), "id"
    )


def _join_user_responses(parsed_requests: DataFrame, chunks: DataFrame) -> DataFrame:
    merge_expr = views.merge_page_list_chunks()
    chunk_size = size("piece")
    joined = skew_aware_chunked_join(
        parsed_requests, chunks, ["key"], ["request_id"], merge_expr, chunk_size
    )
    return _with_status(joined, "pages_ids")


def _join_domain_responses(parsed_requests: DataFrame, answers: DataFrame) -> DataFrame:
    return _with_status(
        skew_aware_join(parsed_requests, answers, ["key"], ["request_id"]), "domain"
    )


def _with_status(joined: DataFrame, match_column: str) -> DataFrame:
    return joined.selectExpr(
        "request_id", status_sql(match_column), "* EXCEPT (request_id, key)"
    )


def _with_body(answers: DataFrame) -> DataFrame:
    fields = (name for name in answers.columns if name not in ("request_id", "status"))
    body = when(expr(f"status = {OK}"), json_object(*fields))
    return answers.select("request_id", "status", body.alias("body"))
