"""Allows or blocks pages by their address: fixed rules first, else a logistic regression.

The regression reads hashed character n-grams of host and path, so it recognises parts of words in
hosts that it never saw.  It is trained on the driver from a small table of labelled addresses.
"""

from __future__ import annotations

import math
import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host, path, verdict): a rule holds for its host and all subdomains, for paths that start with its path.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

#: Addresses whose pages are text worth reading: reference works, science, news, authorities, manuals, hobbies.
#: In both lists, two in five addresses are made up, on the reserved names example and test, so that these names decide nothing.
WANTED = """
en.wikipedia.org/wiki/Photosynthesis          de.wikipedia.org/wiki/Berlin               fr.wikipedia.org/wiki/Paris
es.wikipedia.org/wiki/Madrid                  en.wiktionary.org/wiki/language            en.wikisource.org/wiki/Main_Page
www.gutenberg.org/ebooks/1342                 archive.org/details/texts                  www.britannica.com/science/gravity-physics
arxiv.org/abs/1706.03762                      www.nature.com/articles/171737a0           www.science.org/journal/science
pubmed.ncbi.nlm.nih.gov/13054692              journals.plos.org/plosone/browse           www.jstor.org/stable/2709413
plato.stanford.edu/entries/kant/              ocw.mit.edu/courses/mathematics            www.ox.ac.uk/about
www.cam.ac.uk/research/news                   www.ethz.ch/de/studium.html                www.sorbonne-universite.fr/
www.bbc.co.uk/news/world                      www.theguardian.com/science                www.reuters.com/world/
www.lemonde.fr/sciences/                      www.spiegel.de/wissenschaft/               elpais.com/ciencia/
www.zeit.de/wissen/index                      www.nytimes.com/section/books              apnews.com/hub/weather
www.tagesschau.de/ausland/                    www.liberation.fr/culture/                 www.elmundo.es/cultura.html
docs.python.org/3/library/string.html         developer.mozilla.org/en-US/docs/Web       www.kernel.org/doc/html/latest
www.postgresql.org/docs/current/sql.html      spark.apache.org/docs/latest/              gcc.gnu.org/onlinedocs/
stackoverflow.com/questions/11227809          math.stackexchange.com/questions/71874     news.ycombinator.com/item?id=1
www.w3.org/TR/html52/                         www.rfc-editor.org/rfc/rfc9110.html        doc.rust-lang.org/book/
www.nasa.gov/missions                         www.esa.int/Science_Exploration            www.noaa.gov/weather
www.who.int/health-topics/malaria             www.un.org/en/about-us                     europa.eu/european-union/index_en
www.gov.uk/browse/education                   www.bundestag.de/dokumente                 www.service-public.fr/
www.loc.gov/collections/                      www.bl.uk/collection-items                 www.bnf.fr/fr/collections
www.louvre.fr/en/explore                      www.britishmuseum.org/collection           www.museodelprado.es/coleccion
www.nationalgeographic.com/animals            www.smithsonianmag.com/history/            www.metoffice.gov.uk/weather
www.allrecipes.com/recipe/23600               www.bbcgoodfood.com/recipes/onion-soup     www.chefkoch.de/rezepte/
www.rhs.org.uk/plants/roses                   www.goodreads.com/book/show/1885           www.imdb.com/title/tt0017136
www.openstreetmap.org/node/1                  www.bahn.de/fahrplan                       www.nationalrail.co.uk/stations/
www.morning-news.example.com/en/world         blog.gardening-notes.example.com/en/roses  recipes.home-kitchen.example.com/soups
www.city-library.example.com/en/catalogue     m.weather-report.example.com/de/berlin     history.old-maps.example.com/fr/paris
www.university-press.example.com/journals     www.train-times.example.com/en/stations    blog.mountain-walks.example.com/es/rutas
science.star-atlas.example.org/planets/mars   www.chess-club.example.org/en/games        health.city-hospital.example.org/eye
wiki.open-source.example.org/en/kernel        www.film-reviews.example.net/en/825        travel.river-boats.example.net/it/roma
music.choir-songs.example.net/scores/bach     www.school-books.example.net/maths         forum.bicycle-repair.example.net/en/991
www.parliament-records.test/debates/77        www.village-museum.test/en/visit           www.bird-watching.test/de/arten
letters.family-archive.test/1912              www.local-theatre.test/fr/programme        blog.woodwork-bench.test/en/joints
www.river-ecology.example.com/en/fish         language-lessons.example.com/es/verbos     www.county-court.example.com/en/rulings
astronomy-club.example.com/de/sterne          www.rural-health.example.com/en/clinics    poems-and-essays.example.com/fr/poemes
www.bridge-engineering.example.com/en/steel   primary-school.example.com/en/homework     www.coastal-birds.example.com/de/77
village-council.example.org/en/minutes        www.soil-science.example.org/en/papers     folk-tales.example.org/de/maerchen
www.museum-of-glass.example.org/fr/salles     translators-guild.example.org/es/guia      www.railway-history.example.org/en/1845
geology-notes.example.net/en/basalt           www.bread-baking.example.net/de/brot       choir-practice.example.net/fr/chants
www.island-ferries.example.net/en/times       statistics-course.example.net/es/medias    www.orchard-keepers.test/en/apples
novel-readers.test/en/reviews                 www.mountain-rescue.test/de/hinweise       physics-lectures.test/fr/cours
"""
#: Known advertising, tracking, betting and adult hosts, and made-up addresses of spam and sham shops.
UNWANTED = """
ad.doubleclick.net/ddm/clk/1                    pagead2.googlesyndication.com/pagead/ads        www.googleadservices.com/pagead/aclk
ib.adnxs.com/click                              ads.pubmatic.com/AdServer/js                    cdn.taboola.com/libtrc/
widgets.outbrain.com/outbrain.js                static.criteo.net/js/ld/ld.js                   ads.yahoo.com/pixel
sync.mathtag.com/sync/img                       b.scorecardresearch.com/beacon.js               ads.linkedin.com/collect
securepubads.g.doubleclick.net/tag/js/gpt.js    tpc.googlesyndication.com/simgad/1              c.amazon-adsystem.com/aax2/apstag.js
ads.rubiconproject.com/prebid/                  us-u.openx.net/w/1.0/                           tags.bluekai.com/site/
pixel.quantserve.com/pixel                      dis.criteo.com/dis/                             ad.turn.com/r/cs
match.adsrvr.org/track/cmf                      www.popads.net/pop.js                           static.ads-twitter.com/uwt.js
www.partypoker.com/en/poker                     www.unibet.com/betting/sports                   www.betfair.com/sport/
www.redtube.com/videos                          www.youporn.com/browse/                         bat.bing.com/bat.js
adserver.example.com/en/banner/468x60           track.example.net/click?id=1                    www.banner-ads.example.org/en/show
www.bet365.com/en/sports                        www.888casino.com/slots/                        www.pokerstars.com/poker/
sports.williamhill.com/betting/                 www.casino.com/bonus                            online-casino.test/de/free-spins
best-casino-bonus.example.com/en/slots          www.pornhub.com/categories                      www.xvideos.com/tags
xhamster.com/videos                             adult-cams.example.net/fr/live                  xxx-videos.test/es/free
buy-viagra-online.example.com/en/order          www.cheap-meds.example.org/en/pills             discount-pills.test/en/buy/now
online-pharmacy-cheap.example.net/de/cialis     weight-loss-pills.example.com/fr/offer          cheap-replica-watches.test/es/rolex
free-iphone-winner.example.com/en/claim         win-free-prizes.test/en/spin                    www.free-gift-cards.example.net/de/win
get-rich-quick.example.org/fr/bitcoin           instant-payday-loans.example.com/es/apply       cheap-loans-online.test/en/apply
buy-followers-cheap.example.net/en/instagram    seo-backlinks-cheap.example.com/de/buy          spam-links.example.org/fr/directory
link-farm.test/es/links/page99                  download-free-cracks.example.com/en/keygen      warez-downloads.test/en/serial
"""

FEATURES = 1 << 15
SIZES = (3, 4, 5)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled addresses as rows of url and blocked."""
    rows = [(f"https://{url}", blocked) for text, blocked in ((WANTED, False), (UNWANTED, True)) for url in text.split()]
    return spark.createDataFrame(rows, "url string, blocked boolean")


def features(host: str, path: str) -> np.ndarray:
    """Places of the n-grams of host and path in a hashed feature vector, each once."""
    found = set()
    for part, text in (("h", f"^{host}$"), ("p", f"^{path}$")):
        for size in SIZES:
            found.update(part + text[i : i + size] for i in range(len(text) - size + 1))
    return np.fromiter({zlib.crc32(g.encode("utf-8")) % FEATURES for g in found}, np.int64)


@dataclass
class UrlModel:
    """Weights of hashed n-grams, and a bias."""

    weights: np.ndarray
    bias: float

    def probability(self, host: str, path: str) -> float:
        """Probability that the address is one to block; an address without n-grams has the bias alone."""
        at = features(host, path)
        score = self.bias + float(self.weights[at].sum()) / math.sqrt(len(at) or 1)
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, score))))


def train(labelled: DataFrame, rows: int = 10_000, steps: int = 2000, rate: float = 2.0, decay: float = 1e-4) -> UrlModel:
    """Fits the regression by gradient descent on at most ``rows`` labelled addresses (url, blocked).

    Without any, every address has an even chance, which blocks none.
    """
    sample = labelled.select(*url_parts(F.col("url")), F.col("blocked").cast("double")).na.drop().limit(rows).collect()
    if not sample:
        return UrlModel(np.zeros(FEATURES, np.float32), 0.0)
    places = [features(r["host"], r["path"]) for r in sample]
    row = np.repeat(np.arange(len(places)), [len(p) for p in places])
    column, share = np.concatenate(places), np.repeat([1 / math.sqrt(len(p) or 1) for p in places], [len(p) for p in places])
    blocked = np.array([r["blocked"] for r in sample])
    weights, bias = np.zeros(FEATURES), 0.0
    for _ in range(steps):
        score = bias + np.bincount(row, weights[column] * share, len(places))
        error = 1 / (1 + np.exp(-score)) - blocked
        weights -= rate * (np.bincount(column, error[row] * share, FEATURES) / len(places) + decay * weights)
        bias -= rate * error.mean()
    return UrlModel(weights.astype(np.float32), float(bias))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty for null or without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host.alias("host"), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1).alias("path")


def match_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule that fits, as (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, model: UrlModel, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Returns page_id, host, path, rule, verdict and block_probability for every row.

    Needs page_id and url and ignores other columns.  Null or malformed addresses have empty host and
    path, fit no rule, and are judged by the regression like any other text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            pairs = zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True)
            chance = pa.array([shared.value.probability(host, path) for host, path in pairs], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, chance], [*batch.schema.names, "block_probability"])

    page_id = pages.schema["page_id"].dataType.simpleString()
    scored = pages.select("page_id", *url_parts(F.col("url"))).mapInArrow(
        score, f"page_id {page_id}, host string, path string, block_probability double"
    )
    rule = match_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")
    return scored.withColumn("fits", rule).select(
        "page_id", "host", "path", "fits.rule", F.coalesce("fits.verdict", learned).alias("verdict"), "block_probability"
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), train(labelled_urls(spark)))
