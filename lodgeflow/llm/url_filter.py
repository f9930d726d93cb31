"""Which pages to crawl or keep, judged by their addresses alone.

Hand-written rules come first.  What no rule fits is judged by a logistic regression on hashed character n-grams
of host and path, trained from a small table of labelled addresses.  Every address is judged where it is read.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.common import ascii_lower, map_texts

NGRAMS = (3, 4, 5)
BUCKETS = 1 << 14
# The model learns from so many labelled addresses at most.
MOST_LABELLED = 5_000

# Invented addresses of unwanted and of ordinary pages, to start from where no labelled table is at hand.
UNWANTED = """
casino.example/slots/jackpot  royal-casino.test/bonus  win-big.example/roulette  poker-room.test/play
best-bets.example/odds/today  sports-betting.test/free-bet  lotto-winner.example/claim  slots-online.test/spins
xxx-videos.example/watch  adult-chat.test/live  hot-sex.example/gallery  porn-tube.test/top
escort-girls.example/city  nude-cams.test/room  adult-toys.example/sale  sexy-dating.test/join
cheap-viagra.example/buy  pills-online.test/order  pharmacy-deals.example/no-prescription  diet-pills.test/offer
miracle-cure.example/trial  buy-cialis.test/discount  meds-cheap.example/cart  steroids-shop.test/order
ads.example/click  adserver.test/banner  track.example/pixel  ad-tracker.test/redirect
popup-ads.example/offer  click-track.test/r  affiliate-ads.example/go  tracking.test/beacon
spam.example/links  link-farm.test/seo  spam-blog.example/keywords  buy-links.test/backlinks
free-money.example/now  get-rich.test/fast  payday-loans.example/apply  easy-cash.test/loan
poker-bonus.example/casino  slots-casino.test/jackpot-win  betting-odds.example/football-bets  bingo-jackpot.test/bonus
adult-videos.example/xxx  sex-chat.test/cams  porn-gallery.example/nude  live-sex-cams.test/adult
viagra-pills.example/cheap  online-pharmacy.test/pills  diet-supplements.example/miracle  cheap-cialis.test/pharmacy
banner-ads.example/click  pixel-tracker.test/track  adclick.example/redirect  ad-server.test/ads/popup
spam-links.example/seo  cheap-backlinks.test/buy  link-exchange.example/spam  keyword-farm.test/spam-links
fast-loans.example/cash  free-cash.test/money  bitcoin-doubler.example/free-money  loan-approval.test/payday
free-iphone.example/winner  survey-prize.test/claim  cracked-software.example/keygen  warez.test/download
malware.example/setup  phishing-login.test/verify  fake-watches.example/replica  torrent-free.test/movies
"""
ORDINARY = """
www.example/about  blog.example/2024/05/walking-the-coast  news.test/politics/election-results  docs.example/guide/install
library.test/catalogue/history  museum.example/exhibitions  university.test/courses/physics  school.example/timetable
recipes.test/soup/lentil  garden.example/roses/pruning  weather.test/forecast/week  maps.example/town/centre
wiki.test/page/river  encyclopedia.example/article/volcano  science.test/journal/issue-12  health.example/advice/sleep
hotel.test/rooms  travel.example/trains/timetable  railway.test/stations  airport.example/arrivals
council.test/services/waste  government.example/forms/tax  court.test/judgments/2023  parliament.example/debates
software.test/docs/api  code.example/project/readme  forum.test/thread/8812  help.example/faq
music.test/albums/review  books.example/authors/interview  film.test/festival/programme  theatre.example/season
sports.test/football/report  cycling.example/routes/hills  chess.test/openings  running.example/training-plan
bakery.test/bread  restaurant.example/menu  farm.test/market  bookshop.example/new-arrivals
m.example/article/301  www.test/de/uebersicht  portal.example/fr/actualites  magazine.test/es/cultura
the-daily.example/opinion  city-guide.test/walks  photo-club.example/gallery/landscape  open-data.test/tables
morning-news.test/world/report  evening-paper.example/article/5521  travel-blog.test/2021/islands  village-school.example/news
city-library.test/opening-hours  art-museum.example/collection/drawings  open-university.test/lectures  botany.example/plants/ferns
mountain-weather.test/today  history-wiki.example/page/castle  star-charts.test/planets  medical-journal.example/article/77
python-docs.test/tutorial  developer.example/reference/strings  linux-forum.test/thread/120  app-help.example/getting-started
jazz-records.test/reviews  film-archive.example/catalogue  poetry.test/readings  football-club.example/fixtures
town-council.test/planning  national-parks.example/trails  bus-timetable.test/routes  harbour-hotel.example/breakfast
kitchen.example/tips/knives  history.test/letters/1914  language.example/grammar/verbs  nature.test/birds/owls
"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the path, A-Z in lower case, and the path; empty where there is no ``://``."""
    behind = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    behind = F.coalesce(behind, F.lit(""))
    return (ascii_lower(F.regexp_extract(behind, r"^[^/?#]*", 0)), F.regexp_extract(behind, r"^[^/?#]*([^?#]*)", 1))


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the ``rules`` that fits, else null.

    A rule is a host and the start of a path (``example.com/en/``) and fits the host with all its subdomains.  Of two rules
    of equal length the one with the longer host wins.  Each row tries the rules in turn, so this is for lists written by hand.
    """
    def specific(rule: str) -> tuple:
        return len(rule), rule.index("/"), rule

    tried = []
    for rule in sorted(set(rules), key=specific, reverse=True):
        name, start = rule[:rule.index("/")], rule[rule.index("/"):]
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        tried.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*tried, F.lit(None).cast("string"))


def labelled_addresses(spark: SparkSession) -> DataFrame:
    """The starting table: ``host``, ``path`` and ``unwanted`` (1 or 0)."""
    rows = [(*a.partition("/")[::2], label) for label, text in ((1, UNWANTED), (0, ORDINARY)) for a in text.split()]
    return spark.createDataFrame(rows, "host string, path string, unwanted int").withColumn("path", F.concat(F.lit("/"), "path"))


def address_text(host: Column, path: Column) -> Column:
    """What the model reads: host and path.  The host's top domain, which says little, stays out."""
    return F.concat(F.lit("."), F.regexp_replace(host, r"\.?[^.]*$", ""), F.lit("."), path)


def hashed_ngrams(text: str, ngrams: Sequence[int] = NGRAMS, buckets: int = BUCKETS) -> list[int]:
    """The buckets of all character n-grams of ``text``, each once."""
    data = text.lower().encode("utf-8", "replace")
    return sorted({crc32(data[k:k + n]) % buckets for n in ngrams for k in range(len(data) - n + 1)})


def train_address_model(labelled: DataFrame, most: int = MOST_LABELLED, regularisation: float = 0.003,
                        steps: int = 400) -> np.ndarray:
    """Weights of a logistic regression on hashed n-grams of ``host`` and ``path``, the last one its constant.

    It learns the label ``unwanted`` (1 or 0) from at most ``most`` rows, picked by hash; rows without a label teach nothing.
    """
    rows = labelled.filter("unwanted is not null").select(address_text(F.col("host"), F.col("path")).alias("text"), "unwanted") \
        .filter("text is not null").orderBy(F.xxhash64("text"), "text", "unwanted").limit(most).collect()
    grams = [[*hashed_ngrams(r["text"]), BUCKETS] for r in rows]
    weights = np.zeros(BUCKETS + 1)
    if not rows:
        return weights
    label = np.array([r["unwanted"] for r in rows], float)
    row, bucket = np.repeat(np.arange(len(rows)), [len(g) for g in grams]), np.concatenate(grams).astype(np.int64)
    # steps along the gradient with momentum; no row has more n-grams than this, so they never overshoot
    rate, ahead = 4 / max(map(len, grams)), weights
    for k in range(steps):
        error = 1 / (1 + np.exp(-np.bincount(row, ahead[bucket], len(rows)))) - label
        slope = np.bincount(bucket, error[row], len(weights)) / len(rows) + regularisation * ahead
        before, weights = weights, ahead - rate * slope
        ahead = weights + k / (k + 3) * (weights - before)
    return weights


def judge_addresses(pages: DataFrame, allow: Sequence[str], block: Sequence[str], model: np.ndarray,
                    id_col: str = "page_id", url_col: str = "url", least: float = 0.6) -> DataFrame:
    """Per row: its id, ``host``, ``path``, the ``rule`` that fits or null, the ``verdict`` and the model's ``score``.

    ``score`` is the chance that the page is unwanted; without a rule, pages of ``least`` or more are blocked.  A null address
    or one without ``://`` has an empty host and path, and the score of an address that says nothing.
    """
    host, path = host_and_path(F.col(url_col))
    named = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    ruled = named.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), [*allow, *block])) \
        .withColumn("_text", address_text(F.col("host"), F.col("path")))

    def start():
        def of_text(text: str) -> tuple:
            return (float(1 / (1 + np.exp(-model[[*hashed_ngrams(text), BUCKETS]].sum()))),)

        return of_text

    scored = map_texts(ruled, [id_col, "host", "path", "rule"], "_text", {"score": "double"}, start)
    verdict = (F.when(F.col("rule").isin(list(block)), "block").when(F.col("rule").isNotNull(), "allow")
               .when(F.col("score") >= least, "block").otherwise("allow"))
    return scored.select(id_col, "host", "path", "rule", verdict.alias("verdict"), "score")
