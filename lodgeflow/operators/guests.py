"""Which registration cards belong to one guest.

Cards are linked through what they share, never pair by pair: every card links to the first card with the same name and
contact.  Similar names of one birth date are found by a part that two edits leave whole.  Where very many names share a
date, every name links instead to the first name of a group in which any two are at most two edits apart.  So the work grows
with the number of cards, however many of them share an address, a phone number or a birth date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.text import blank_to_null, folded, guest_key
from lodgeflow.operators.components import connected_components

# Of birth dates with more names than this, names are not compared with each other but linked through patterns.
MOST_COMPARED = 2000


def name_parts(name: Column) -> Column:
    """Keys under which a name is ``kept``, and those under which names of its length or shorter are sought.

    A name is kept by each of its three thirds.  Two edits leave one third of the shorter of two names whole, moved
    by no more than the edits before it, and by the difference in length less those behind it.
    """
    size = F.length(name)

    def part(length: Column, third: int, moved: int, kept: bool) -> Column:
        start, end = (F.floor(length * k / 3).cast("int") for k in (third, third + 1))
        inside = (start + moved >= 0) & (end + moved <= size) & (length > 2)
        key = F.concat_ws("\x01", length, F.lit(third), name.substr(start + moved + 1, end - start))
        return F.when(inside, F.struct(key.alias("key"), F.lit(kept).alias("kept")))

    sought = [part(size - shorter, third, moved, False) for shorter in range(3) for third in range(3)
              for moved in range(-2, 3) if abs(moved) <= third and abs(shorter - moved) <= 2 - third]
    return F.array_compact(F.array(*[part(size, third, 0, True) for third in range(3)], *sought))


def similar_names(people: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between all names of one birth date that are at most two edits apart."""
    n_tasks = int(people.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = people.repartition(n_tasks, "birth_date").select("birth_date", F.struct("card_id", "name").alias("card"),
                                                    F.explode(name_parts(F.col("name"))).alias("part"))
    # a date's names lie in one task, and no group holds more than they are
    kept, sought = (F.collect_list(F.when(c, F.col("card"))) for c in (F.col("part.kept"), ~F.col("part.kept")))
    groups = parts.groupBy("birth_date", "part.key").agg(kept.alias("kept"), sought.alias("sought"))
    return groups.filter("size(kept) > 0 AND size(sought) > 1").select(F.explode("kept").alias("x"), "sought") \
        .select("x", F.explode("sought").alias("y")) \
        .filter("x.card_id <> y.card_id AND levenshtein(x.name, y.name, 2) >= 0") \
        .select(F.col("x.card_id").alias("a"), F.col("y.card_id").alias("b"))


def two_gap_patterns(name: Column) -> Column:
    """The name with two gaps, each put between two characters or in place of one, in every way.

    Two names share such a pattern exactly when at most two characters must be inserted, removed or replaced
    to turn one into the other.
    """
    size = F.length(name)

    def with_second_gap(start: Column, rest: Column) -> Column:
        # ``start`` ends before the first gap, ``rest`` follows it
        def at(j: Column) -> Column:
            before, after = F.concat(start, F.lit("\x01"), rest.substr(F.lit(1), j), F.lit("\x01")), j + 1
            behind = rest.substr(after, F.length(rest))
            return F.array(F.concat(before, behind), F.concat(before, behind.substr(F.lit(2), F.length(rest))))
        return F.flatten(F.transform(F.sequence(F.lit(0), F.length(rest)), at))

    def from_first_gap(i: Column) -> Column:
        start, rest = name.substr(F.lit(1), i), name.substr(i + 1, size)
        return F.concat(with_second_gap(start, rest), with_second_gap(start, rest.substr(F.lit(2), size)))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), size), from_first_gap)))


def links_to_first(rows: DataFrame, shared: list[str], id_col: str = "card_id") -> DataFrame:
    """Links ``a``, ``b`` from every row to the one with the least id among those equal in ``shared`` (none of it null)."""
    rows = rows.dropna(subset=shared).select(id_col, *shared)
    firsts = rows.groupBy(*shared).agg(F.min(id_col).alias("b"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return rows.join(firsts, shared).filter(F.col(id_col) != F.col("b")).select(F.col(id_col).alias("a"), "b")


def guest_identities(cards: DataFrame, most_compared: int = MOST_COMPARED) -> DataFrame:
    """Per card: ``card_id`` and ``guest_id``, the least card id of the same guest.

    Cards link when their names are equal and they share an e-mail or a phone number, or when they share the birth date
    and one name turns into the other by at most two edits; links carry over.  A card without a full name stays alone.
    """
    first, last = folded("first_name"), folded("last_name")
    named = cards.select("card_id", F.concat(first, F.lit(" "), last).alias("name"), guest_key("email").alias("email"),
                         blank_to_null(F.regexp_replace("phone", "[^0-9]", "")).alias("phone"), "birth_date") \
        .filter("name is not null")
    links = links_to_first(named, ["name", "email"]).union(links_to_first(named, ["name", "phone"])) \
        .union(links_to_first(named, ["name", "birth_date"]))
    # one row per name and birth date; names alone on their date need no comparing
    people = named.dropna(subset=["birth_date"]).groupBy("birth_date", "name").agg(F.min("card_id").alias("card_id"))
    shared_dates = people.groupBy("birth_date").agg(F.count("*").alias("n")).filter("n > 1")
    people = people.join(shared_dates, "birth_date")
    compared = similar_names(people.filter(F.col("n") <= most_compared))
    # each name gives hundreds of rows, so the few names are dealt out to all tasks first
    n_tasks = int(cards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    patterns = people.filter(F.col("n") > most_compared).repartition(n_tasks, "card_id").select(
        "card_id", "birth_date", F.explode(two_gap_patterns(F.col("name"))).alias("pattern"))
    similar = patterns.groupBy("birth_date", "pattern").agg(F.collect_set("card_id").alias("cards")).filter("size(cards) > 1") \
        .select(F.explode("cards").alias("a"), F.array_min("cards").alias("b")).filter("a <> b")
    roots = connected_components(links.union(compared).union(similar))
    return cards.select("card_id").join(roots.withColumnRenamed("node", "card_id"), "card_id", "left") \
        .select("card_id", F.coalesce("root", "card_id").alias("guest_id"))
