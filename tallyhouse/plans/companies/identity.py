"""Company entity resolution using shared listings and fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions import text, variant
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import labelled_union, lookup_join
from tallyhouse.operators.similarity import jaccard_join
from tallyhouse.plans.companies.listings import with_variants
from tallyhouse.plans.filings.views import read_entries
from tallyhouse.session import checkpoint
from tallyhouse.sources.tables import read_table


def identity_groups(companies: DataFrame) -> DataFrame:
    """Return each company id with the minimum id and the size of its connected component.

    Companies are linked by a shared primary ticker or quote id, directly or transitively. Those
    that share an identifier are linked to the minimum company id among them, not pairwise.
    """
    companies = companies.filter("company_id IS NOT NULL")
    quotes = (
        with_variants(companies)
        .selectExpr(
            "company_id", f"explode({variant.elements('permid_quote_id')}) AS quote"
        )
        .filter(f"{variant.json_type('quote')} = 'string'")
        .selectExpr("company_id", f"{variant.as_text('quote')} AS code")
    )
    tickers = companies.selectExpr("company_id", "primary_ticker AS code")
    codes = labelled_union("kind", {"ticker": tickers, "quote": quotes})
    codes = checkpoint(codes.filter("code != ''"))
    hubs = codes.groupBy("kind", "code").agg(expr("min(company_id) AS hub"))
    edges = lookup_join(codes, hubs, ["kind", "code"]).selectExpr(
        "company_id AS a", "hub AS b"
    )

    components = connected_components(edges).withColumnRenamed("node", "company_id")
    members = (
        companies.select("company_id")
        .distinct()
        .join(components, "company_id", "left")
        .selectExpr("company_id", "coalesce(component, company_id) AS group_id")
    )
    sizes = components.groupBy(expr("component AS group_id")).count()
    return lookup_join(members, sizes, ["group_id"], "left").selectExpr(
        "company_id", "group_id", "coalesce(count, 0) + 1 AS group_size"
    )


def match_filers(
    entries: DataFrame, companies: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Return every ``(cik, company_id, similarity)`` whose best name match meets the threshold.

    The score is the Jaccard similarity of the normalised names' character trigrams. Names are
    deduplicated first, so each is compared once regardless of how many records use it.
    """
    filer_names = checkpoint(_distinct_names(entries, "cik", "left_id"))
    company_names = checkpoint(_distinct_names(companies, "company_id", "right_id"))
    pairs = jaccard_join(
        _trigram_sets(filer_names, "left_id"),
        _trigram_sets(company_names, "right_id"),
        threshold,
    )
    pairs = lookup_join(
        lookup_join(pairs, filer_names, ["left_id"]), company_names, ["right_id"]
    )
    return pairs.groupBy("cik", "company_id").agg(expr("max(similarity) AS similarity"))


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company ids by shared tickers and quote ids."""
    return identity_groups(read_table(spark, data_dir, "company_metadata"))


def filer_company_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match filers to companies by name, since the two tables share no id."""
    companies = read_table(spark, data_dir, "company_metadata")
    return match_filers(read_entries(spark, data_dir, "cik", "company_name"), companies)


def _distinct_names(df: DataFrame, id_col: str, name_col: str) -> DataFrame:
    names = df.selectExpr(
        id_col, f"{text.normalise_name('company_name')} AS {name_col}"
    )
    return names.filter(f"{id_col} IS NOT NULL AND length({name_col}) >= 3").distinct()


def _trigram_sets(names: DataFrame, name_col: str) -> DataFrame:
    distinct_names = names.selectExpr(f"{name_col} AS id").distinct()
    return distinct_names.selectExpr("id", f"{text.trigrams('id')} AS tokens")
