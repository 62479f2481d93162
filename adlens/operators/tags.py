"""Tag rules: each maps a log row to a list of weighted tags.

A rule is a Column of type ``array<struct<tag string, weight bigint>>``
evaluated on a log row, so any number of rules run in one projection and a
caller's own rule (:func:`custom_rule`) plugs in beside the built-in ones.
The built-in rules, in the order :func:`tag_events` applies them:

- ad slot type: ``LC`` + ``adspacetype`` zero-padded to two digits, if > 0
- ad slot name: ``LN`` + ``adspacetypename`` if not blank
- channel: ``CN`` + ``adplatformproviderid`` (NULL as 0)
- app: ``APP`` + the resolved app name (see ``enrich.enrich_app_name``)
- device os, network, carrier: fixed codes (below)
- keywords: ``K`` + each ``|``-separated word of 3 to 8 characters, else
  the no-keyword tag
- region: ``ZP`` + province and ``ZC`` + city, NULL written as ``null``
- business area: each area name of the row's map cell, unprefixed
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from adlens.functions.ids import primary_user_id
from adlens.functions.text import is_not_blank, num

# Device tags, exact strings with their inner spaces.
OS_TAGS = {1: "Android D00010001", 2: "IOS D00010002", 3: "WinPhone D00010003"}
OS_OTHER = "其 他 D00010004"
NETWORK_TAGS = {"WIFI": "WIFI D00020001", "4G": "4G D00020002", "3G": "3G D00020003",
                "2G": "2G D00020004"}
NETWORK_OTHER = "_   D00020005"
CARRIER_TAGS = {"移动": "移 动 D00030001", "联通": "联 通 D00030002", "电信": "电 信 D00030003"}
CARRIER_OTHER = "_ D00030004"
# Tag for a row with no qualifying keyword ("no keyword").
NO_KEYWORD = "K没有关键字"



def empty_tags() -> Column:
    """An empty tag list."""
    return F.array().cast("array<struct<tag:string,weight:bigint>>")


def tag(text: Column, weight: int | Column = 1) -> Column:
    """One tag struct."""
    w = weight if isinstance(weight, Column) else F.lit(weight)
    return F.struct(text.alias("tag"), w.cast("long").alias("weight"))


def one_tag(text: Column) -> Column:
    """A list holding one tag of weight 1."""
    return F.array(tag(text))


def optional_tag(condition: Column, text: Column) -> Column:
    """A one-tag list when ``condition`` holds, else an empty list."""
    return F.when(condition, one_tag(text)).otherwise(empty_tags())


def tag_ad_slot_type() -> Column:
    t = num("adspacetype")
    return optional_tag(t > 0, F.format_string("LC%02d", t))


def tag_ad_slot_name(compat: bool = False) -> Column:
    name = F.col("adspacetypename")
    if compat:
        return optional_tag(~is_not_blank(name), F.concat(F.lit("LN"), F.coalesce(name, F.lit("null"))))
    return optional_tag(is_not_blank(name), F.concat(F.lit("LN"), name))


def tag_channel() -> Column:
    return one_tag(F.concat(F.lit("CN"), num("adplatformproviderid").cast("string")))


def tag_app(app_name: Column | str = "app_name") -> Column:
    name = F.col(app_name) if isinstance(app_name, str) else app_name
    return one_tag(F.concat(F.lit("APP"), name))


def _lookup(col: Column, mapping: dict, other: str) -> Column:
    expr = None
    for key, text in mapping.items():
        expr = (F.when(col == key, F.lit(text)) if expr is None
                else expr.when(col == key, F.lit(text)))
    return expr.otherwise(F.lit(other))


def tag_device_os() -> Column:
    return one_tag(_lookup(F.col("client"), OS_TAGS, OS_OTHER))


def tag_network() -> Column:
    return one_tag(_lookup(F.col("networkmannername"), NETWORK_TAGS, NETWORK_OTHER))


def tag_carrier() -> Column:
    return one_tag(_lookup(F.col("ispname"), CARRIER_TAGS, CARRIER_OTHER))


def tag_keywords(compat: bool = False) -> Column:
    """Keyword tags; ``compat`` tests the length of the whole field instead."""
    kw = F.coalesce(F.col("keywords"), F.lit(""))
    if compat:
        n = F.length(kw)
        short = n.between(3, 8)
        return (F.when(short & ~kw.contains("|"), one_tag(F.concat(F.lit("K"), kw)))
                .when(short, empty_tags())
                .otherwise(one_tag(F.lit(NO_KEYWORD))))
    words = F.filter(F.split(kw, r"\|", -1), lambda w: F.length(w).between(3, 8))
    tags = F.transform(words, lambda w: tag(F.concat(F.lit("K"), w)))
    return F.when(F.size(words) > 0, tags).otherwise(one_tag(F.lit(NO_KEYWORD)))


def tag_region() -> Column:
    p = F.concat(F.lit("ZP"), F.coalesce(F.col("provincename"), F.lit("null")))
    c = F.concat(F.lit("ZC"), F.coalesce(F.col("cityname"), F.lit("null")))
    return F.array(tag(p), tag(c))


def tag_business_area(areas: Column | str = "areas") -> Column:
    """One tag per area name of the row's cell; none for unlocated rows."""
    a = F.col(areas) if isinstance(areas, str) else areas
    return F.coalesce(F.transform(a, lambda x: tag(x)), empty_tags())


def custom_rule(condition: Column, text: Column, weight: int | Column = 1) -> Column:
    """Build a rule giving one tag ``text`` of ``weight`` to rows where ``condition`` holds."""
    return F.when(F.coalesce(condition, F.lit(False)), F.array(tag(text, weight))).otherwise(empty_tags())


def builtin_rules(compat: bool = False, business_areas: bool = True) -> list[Column]:
    """The ten built-in rules in their fixed order; the row must carry
    ``app_name`` (from enrichment) and ``areas`` (its cell's areas or NULL).
    ``business_areas=False`` leaves out the area rule, as the older identity
    job did."""
    rules = [
        tag_ad_slot_type(), tag_ad_slot_name(compat), tag_channel(), tag_app(),
        tag_device_os(), tag_network(), tag_carrier(), tag_keywords(compat),
        tag_region(),
    ]
    return rules + [tag_business_area()] if business_areas else rules


def apply_rules(rows: DataFrame, rules: Sequence[Column], keep: Sequence[str] = ("sessionid",),
                user_key: Column | None = None) -> DataFrame:
    """``keep`` columns, the user key (by default from the row's ids) and the concatenated tag lists of ``rules``."""
    tags = F.concat(*rules) if len(rules) > 1 else rules[0]
    return rows.select(*keep, (primary_user_id() if user_key is None else user_key).alias("user_key"), tags.alias("tags"))


def explode_tags(tagged: DataFrame, keep: Sequence[str] = ("sessionid",)) -> DataFrame:
    """One row per tag occurrence: ``keep`` columns, tag and weight."""
    return tagged.select(*keep, F.inline("tags"))
