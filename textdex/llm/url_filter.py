"""URL filter: host rules first, then a weighted vocabulary.

One Aho-Corasick automaton finds all terms of the vocabulary in a single pass
over a URL, whose percent-encoded characters are decoded first. A term counts
only as a whole word, with no letter or digit next to it; scripts written
without spaces, like Chinese, have no such bounds. One strict term blocks the
URL, as do several different soft ones. Topic terms are strict in the host,
where they say what a site is about, and soft behind it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import unquote

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textdex.llm.tables import read_table

#: Terms of sites that are never wanted: adult content, gambling, pirated software, drugs sold by spam.
STRICT_TERMS = (
    "anal bangbros bdsm bigtits blowjob blowjobs bukkake camgirl camgirls camsex chaturbate creampie"
    " cuckold cumshot cumshots deepthroat dildo dildos erotica erotik erotika erotique erotico erotismo"
    " gangbang gloryhole handjob hentai livesex milf milfs nsfw"
    " onlyfans porn porno pornhub pornos pornstar pornstars pornografia redtube rule34 sexcam sexcams"
    " sexchat sexo sexshop sextape sextoys sexvideo sexvideos shemale softcore striptease upskirt"
    " webcamsex xhamster xnxx xvideos xxx youporn порно эротика 色情 アダルト 야동"
    " baccarat blackjack bookmaker bookmakers casino casinos kasino kazino onlinecasino"
    " sportsbook sportsbetting togel казино 赌场 博彩 カジノ 카지노"
    " crackz keygen keygens nulled serialz warez"
    " cialis kamagra levitra"
).split()
#: Terms of the same topics that ordinary pages use too.
TOPIC_TERMS = (
    "adult bondage erotic gambling hardcore hookers jackpot jackpots nudes orgy playboy threesome viagra voyeur"
).split()
#: Terms that are suspicious together.
SOFT_TERMS = (
    "ads adsense adserver backlink backlinks clickbait doorway farm linkfarm"
    " popunder spam spammer spammy splog"
    " click fetish masturbation naked nudist orgasm phentermine track tramadol xanax"
    " babe babes bikini boobs cam cams cock dick escort escorts fuck fucking hot lingerie nude pussy"
    " sex sexe sexy stripper tits webcam"
    " bet bets betting bingo gamble gambler lotto lottery poker roulette slot slots wager win winner winners"
    " apuestas paris-sportifs scommesse sportwetten tragamonedas wetten"
    " bonus cheap cheapest free freebie giveaway gratis kostenlos"
    " gratuit prize prizes replica replicas"
    " loan loans millionaire payday"
    " painkillers pharmacy pill pills potency steroids weightloss"
    " crack cracks hack hacks pirate pirated torrent torrents"
).split()
#: Different soft terms that block a URL.
SOFT_LIMIT = 2

#: Characters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, kana and Chinese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")

#: (host, path, verdict): example rules of a site list.
HOST_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def vocabulary(strict: Iterable[str], soft: Iterable[str], topic: Iterable[str] = ()) -> ahocorasick.Automaton:
    terms = ahocorasick.Automaton()
    for kind, group in (("soft", soft), ("topic", topic), ("strict", strict)):
        for term in group:
            terms.add_word(term.lower(), (term.lower(), kind))
    terms.make_automaton()
    return terms


def _joined(a: str, b: str) -> bool:
    """Whether two neighbouring characters belong to one word."""
    return a.isalnum() and b.isalnum() and not UNSPACED.match(a) and not UNSPACED.match(b)


def count_terms(terms: ahocorasick.Automaton, url: str, host: str = "") -> tuple[set[str], set[str]]:
    """The different strict and soft terms in a URL; ``host`` is its host."""
    strict, soft = set(), set()
    if not len(terms):
        return strict, soft
    start = url.find("://") + 3 if host else 0
    site = unquote(url[: start + len(host)]).lower() if host else ""
    url = site + unquote(url[start + len(host) :]).lower()
    for last, (term, kind) in terms.iter(url):
        first = last - len(term) + 1
        if first and _joined(url[first - 1], url[first]) or last + 1 < len(url) and _joined(url[last], url[last + 1]):
            continue
        (strict if kind == "strict" or kind == "topic" and last < len(site) else soft).add(term)
    return strict, soft


def find_rule(rules: Mapping[str, list[tuple[str, str]]], host: str, path: str) -> tuple[str, str] | None:
    """The longest rule ``(host + path, verdict)`` for a page, from rules by
    host; of equally long ones that with the longer host."""
    best = None
    while True:
        for start, verdict in rules.get(host, ()):
            if path.startswith(start) and (best is None or len(host + start) > len(best[0])):
                best = host + start, verdict
        if "." not in host:
            return best
        host = host.partition(".")[2]


def filter_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str, str]] = HOST_RULES,
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
    topic: Iterable[str] = TOPIC_TERMS,
) -> DataFrame:
    """Judge the column ``url`` of each row: adds ``host``, ``path``, ``rule``,
    ``verdict`` (``allow`` or ``block``), ``strict_terms`` and ``soft_terms``;
    other columns pass through, but for those of these names.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``,
    with A-Z lower-cased, the path from there to ``?`` or ``#``. A URL that is
    null or has no ``://`` has neither. A rule holds for its host and all hosts
    below it, on paths that start with its own. ``rule`` is null where the
    vocabulary decides; it looks at the whole URL.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "strict_terms", "soft_terms")
    by_host: dict[str, list[tuple[str, str]]] = {}
    for host, path, verdict in rules:
        by_host.setdefault(host, []).append((path, verdict))
    strict, soft, topic = list(strict), list(soft), list(topic)

    after = F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    lower = F.translate(after, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    empty = F.lit("")
    pages = pages.withColumn("host", F.coalesce(lower, empty)).withColumn("path", F.coalesce(path, empty))
    added = "rule string, verdict string, strict_terms array<string>, soft_terms array<string>"
    schema = T.StructType(pages.schema.fields + T._parse_datatype_string(added).fields)
    url_at = pages.columns.index("url")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = vocabulary(strict, soft, topic)
        for batch in batches:
            found = []
            for url, host, path in zip(*(batch.column(i).to_pylist() for i in (url_at, -2, -1))):
                rule = find_rule(by_host, host, path)
                hard, mild = count_terms(terms, url or "", host)
                verdict = rule[1] if rule else "block" if hard or len(mild) >= soft_limit else "allow"
                found.append((rule and rule[0], verdict, sorted(hard), sorted(mild)))
            new = pd.DataFrame(found, columns=["rule", "verdict", "strict", "soft"])
            words = pa.list_(pa.string())
            kinds = {"rule": pa.string(), "verdict": pa.string(), "strict": words, "soft": words}
            yield pa.RecordBatch.from_arrays(
                batch.columns + [pa.array(new[c].tolist(), kind) for c, kind in kinds.items()], schema.names
            )

    return pages.mapInArrow(judge, schema)


def filter_pages(spark, tables_dir: str) -> DataFrame:
    """Verdicts on the URLs of ``pages``."""
    return filter_urls(read_table(spark, tables_dir, "pages").select("page_id", "url")).drop("url")
