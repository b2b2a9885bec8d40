"""People behind member ids: ids that share contact details, directly or
through others, belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalspark.functions.components import connected_components
from loyalspark.functions.joins import enrich
from loyalspark.sources.model import Model


def _plain(c: str) -> Column:
    """Text without surrounding white space or case; NULL when nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", "")), F.lit(""))


def _digits(c: str) -> Column:
    """A phone number's digits without the country code 1; NULL when there are none."""
    d = F.regexp_replace(c, "[^0-9]", "")
    return F.nullif(F.when((F.length(d) == 11) & d.startswith("1"), F.substring(d, 2, 10)).otherwise(d), F.lit(""))


def contact_links(members: DataFrame) -> DataFrame:
    """Pairs of member ids that share an e-mail address, or a phone number and
    last name. Each id is linked to the least one with the same detail, so a
    detail that many share gives one pair for each of them."""
    details = members.select("member_id", F.explode(F.array(
        _plain("email"), F.concat(_digits("phone"), F.lit(" "), _plain("last_name")))).alias("detail"))
    details = details.where("detail is not null")
    first = details.groupBy("detail").agg(F.min("member_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return enrich(details, first, "detail").where("member_id <> a").select("a", F.col("member_id").alias("b"))


def member_identity_groups(m: Model) -> DataFrame:
    """The person of each member id, named by its least id, and how many ids
    that person has."""
    people = connected_components(contact_links(m.members)).select(
        F.col("node").alias("member_id"), F.col("component").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("person_members"))
    known = m.members.select("member_id").join(enrich(people, sizes, "person_id"), "member_id", "left")
    return known.select("member_id", F.coalesce("person_id", "member_id").alias("person_id"),
                        F.coalesce("person_members", F.lit(1)).cast("long").alias("person_members"))
