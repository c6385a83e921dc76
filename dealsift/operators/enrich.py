"""Place enrichment: normalise deal text, build lookup keys, find each key's
best directory place, check that its address is in the deal's city, and merge
the six place columns into the deal rows.

Lookups run once per distinct ``(term, term_source, city_name)`` key and are
joined back, so a chain brand repeated on thousands of deals costs one lookup
per city spelling. Directory matching is an equi-join on the normalised name;
title terms explode to their substrings (at most 45 for ten characters) so it
stays an equi-join. The directory is ranked before that join, once per name and
once per name and city, so a key meets one place of a chain and not all its branches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealsift.functions.text import bind, norm_text, strip_ws
from dealsift.session import ensure_checkpoint_dir
from dealsift.sources.tables import BROADCAST_ROW_LIMIT

KEY = ["term", "term_source", "city_name"]
PLACE_COLUMNS = ["place_id", "rating", "user_ratings_total", "formatted_address", "lat", "lng"]
TITLE_TERM_CHARS = 10


def city_match(address: Column, city: Column) -> Column:
    """Address contains the city after normalisation; false when either is
    NULL or empty (a blank city matches any address)."""
    ok = address.isNotNull() & city.isNotNull() & (address != "") & (city != "")
    return F.coalesce(ok & norm_text(address).contains(norm_text(city)), F.lit(False))


def lookup_keys(deals: DataFrame) -> DataFrame:
    """Add ``term``, ``term_source`` and ``query``. The brand is used unless
    NULL, '' or 'null' in any case (untrimmed); else the title's first ten
    code points; a NULL city prints as 'None'."""
    brand, title = F.col("brand"), F.col("title")
    usable = brand.isNotNull() & (brand != "") & (F.lower(brand) != "null")
    term = F.when(usable, brand).otherwise(F.substring(title, 1, TITLE_TERM_CHARS))
    source = F.when(usable, "brand").when(title.isNotNull(), "title")
    query = strip_ws(F.concat(term, F.lit(" "), F.coalesce(F.col("city_name"), F.lit("None"))))
    return deals.withColumn("term", term).withColumn("term_source", source).withColumn(
        "query", F.when(term.isNotNull(), query)
    )


def _substrings(s: Column, min_len: int = 2) -> Column:
    """All substrings of ``s`` with at least ``min_len`` code points."""
    n = F.length(s)
    starts = F.sequence(F.lit(1), F.greatest(n - min_len + 1, F.lit(1)))
    per_start = F.transform(
        starts,
        lambda i: F.transform(
            F.sequence(F.lit(min_len), F.greatest(n - i + 1, F.lit(min_len))),
            lambda ln: F.substring(s, i, ln),
        ),
    )
    return F.when(n >= min_len, F.array_distinct(F.flatten(per_start))).otherwise(F.array().cast("array<string>"))


def _in_cities(places: DataFrame, cities: DataFrame) -> DataFrame:
    """``places`` once for every distinct ``city`` of ``cities`` (normalised) that
    their address contains, as by :func:`city_match`.

    The parts of each address that are as long as some city are looked up among the
    cities, so work grows with the addresses and not with places times cities."""
    cities = cities.where(F.col("city").isNotNull()).distinct()
    # A handful of numbers: the different lengths of city names.
    known = cities.agg(F.count(F.lit(1)).alias("n"), F.collect_set(F.length("city")).alias("sizes")).first()
    sizes = F.lit(known["sizes"]).cast("array<int>")

    def parts(address: Column) -> Column:
        fitting = F.filter(sizes, lambda size: size <= F.length(address))
        return F.array_distinct(F.flatten(F.transform(fitting, lambda size: F.transform(
            F.sequence(F.lit(1), F.length(address) - size + 1), lambda at: F.substring(address, at, size)))))

    addressed = places.where(F.col("formatted_address") != "")
    rows = addressed.select("*", F.explode(bind(norm_text(F.col("formatted_address")), parts)).alias("city"))
    return rows.join(F.broadcast(cities) if known["n"] <= BROADCAST_ROW_LIMIT else cities, "city")


def top_places(keys: DataFrame, places: DataFrame) -> DataFrame:
    """Best directory place per distinct lookup key (before the city check).

    Candidates: places whose non-empty normalised name equals the normalised
    term, or for title terms any of its substrings of 2+ code points. Rank:
    address in the key's city first, then longer name, more ratings (NULL
    last), lower place_id. Columns: KEY, place_id, city_ok, n_candidates."""
    ensure_checkpoint_dir(keys.sparkSession)
    city = F.when(F.col("city_name") != "", norm_text(F.col("city_name"))).alias("city")
    k = keys.where(F.col("term").isNotNull()).select(*KEY).distinct().checkpoint()
    nt = norm_text(F.col("term"))
    names = k.select(
        *KEY, city,
        F.explode(
            F.when(F.col("term_source") == "title", F.array_union(F.array(nt), _substrings(nt))).otherwise(F.array(nt))
        ).alias("name_key"),
    ).where(F.col("name_key") != "")
    place = F.struct(
        F.col("user_ratings_total").isNull().alias("no_ratings"),
        (-F.coalesce(F.col("user_ratings_total"), F.lit(0))).alias("neg_ratings"),
        F.col("place_id").alias("place_id"),
    )
    dir_ = places.select(norm_text(F.col("name")).alias("name_key"), "formatted_address", place.alias("place")).where(
        F.col("name_key") != "")
    anywhere = dir_.groupBy("name_key").agg(F.min("place").alias("anywhere"), F.count(F.lit(1)).alias("n"))
    in_city = _in_cities(dir_, k.select(city)).groupBy("name_key", "city").agg(F.min("place").alias("in_city"))
    cand = names.join(anywhere, "name_key").join(in_city, ["name_key", "city"], "left")
    rank = F.struct(
        F.col("in_city").isNull().alias("not_ok"), (-F.length("name_key")).alias("neg_len"),
        F.coalesce("in_city", "anywhere").alias("place"),
    )
    best = cand.groupBy(*KEY).agg(F.min(rank).alias("best"), F.sum("n").alias("n_candidates"))
    best = best.select(
        *[F.col(c).alias(f"_r_{c}") for c in KEY], F.col("best.place.place_id").alias("place_id"),
        (~F.col("best.not_ok")).alias("city_ok"), "n_candidates",
    )
    cond = None
    for c in KEY:
        eq = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = eq if cond is None else cond & eq
    return k.join(best, cond, "left").select(
        *KEY, "place_id", "city_ok", F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates"),
    )


def enrich_from_directory(deals: DataFrame, places: DataFrame, cleaned_at: Column | None = None) -> DataFrame:
    """Every deal row with the six place columns of its best directory place,
    all NULL when there is no candidate or the address is not in the city.
    Other deal columns pass through; ``cleaned_at`` is stamped if given."""
    keyed = lookup_keys(deals)
    best = top_places(keyed, places)
    matched = best.where(F.col("city_ok")).join(
        places.select(*PLACE_COLUMNS), "place_id"
    ).select(*KEY, *PLACE_COLUMNS)
    drop = [c for c in PLACE_COLUMNS if c in deals.columns]
    out = keyed.drop(*drop).join(matched, KEY, "left")
    out = out.select(*[c for c in deals.columns if c not in drop], *PLACE_COLUMNS)
    if cleaned_at is not None:
        out = out.withColumn("cleaned_at", cleaned_at)
    return out


def first_hits(replies: DataFrame) -> DataFrame:
    """Recorded place replies flattened to their first hit."""
    hit = F.get(F.col("places"), 0)
    return replies.select(
        "query", "asked_at", "status",
        F.coalesce(F.size("places"), F.lit(0)).cast("int").alias("n_hits"),
        hit["id"].alias("place_id"), hit["formattedAddress"].alias("formatted_address"),
        hit["location"]["latitude"].alias("lat"), hit["location"]["longitude"].alias("lng"),
        hit["rating"].alias("rating"), hit["userRatingCount"].alias("user_ratings_total"),
    )


def latest_reply(replies: DataFrame, queries: DataFrame) -> DataFrame:
    """Per query, the reply with the greatest asked_at; among equal times one
    with status 200 and hits first, then the lowest first-hit id."""
    hits = first_hits(replies.join(queries, "query", "left_semi"))
    good = (F.col("status") == 200) & (F.col("n_hits") > 0)
    order = F.struct(
        (-F.unix_micros("asked_at")).alias("t"), (~F.coalesce(good, F.lit(False))).alias("bad"),
        F.col("place_id").isNull().alias("no_id"), F.col("place_id").alias("pid"),
    )
    payload = F.struct("status", "n_hits", *PLACE_COLUMNS)
    return hits.groupBy("query").agg(F.min_by(payload, order).alias("r")).select("query", "r.*")


def enrich_from_replies(deals: DataFrame, replies: DataFrame) -> DataFrame:
    """Every deal row with the place columns of the first hit of its query's
    latest recorded reply, kept only when the address is in the deal's city."""
    keyed = lookup_keys(deals)
    queries = keyed.where(F.col("query").isNotNull()).select("query").distinct()
    reply = latest_reply(replies, queries)
    out = keyed.join(reply, "query", "left")
    ok = city_match(F.col("formatted_address"), F.col("city_name"))
    return out.select(
        *[c for c in deals.columns], "query",
        *[F.when(ok, F.col(c)).alias(c) for c in PLACE_COLUMNS],
    )
