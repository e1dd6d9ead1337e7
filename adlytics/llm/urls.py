"""URL allow and block lists as Bloom filter cascades.

A rule is a host and a path prefix, written ``host/path``.  Every url offers its possible rules: its
host and all parent domains, each with every prefix of its path that is as long as some rule's path.
The distinct offers of the whole corpus are the key universe.  For each list the first filter holds the
listed keys; the second holds the unlisted keys of the universe that pass the first; the third the
listed ones that pass the second; and so on until nothing passes wrongly.  A key then is listed exactly
if the first filter that rejects it stands at an even place: membership is exact for the whole corpus,
and urls are judged by looking at bits, without a join.

The filters grow with the lists (about 1.5 bits per rule for each doubling of unlisted keys per listed
one), not with the number of urls; large lists are shared out among several filters.  All steps are DataFrame operations.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.llm.storage import stored

#: Bits per character of a filter's text form, and the largest single filter: 64 million bits.
_DIGIT_BITS = 6
MAX_BITS = 2**26


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after ``://`` with A-Z in lower case, and the path up to ``?`` or ``#``; empty without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), letters, letters.lower()), part(2)


def offers(host: Column, path: Column, path_lengths: list[int], host_labels: int) -> Column:
    """The rules that would fit a url, longest first; their hosts have at most ``host_labels`` labels."""
    labels = F.split(host, r"\.")
    first = F.greatest(F.size(labels) - host_labels + 1, F.lit(1))
    domains = F.transform(F.sequence(first, F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.lit(host_labels)), "."))
    starts = F.array(*(F.when(F.length(path) >= n, F.left(path, F.lit(n))) for n in path_lengths)) \
        if path_lengths else F.array().cast("array<string>")
    keys = F.flatten(F.transform(domains, lambda d: F.transform(F.array_compact(starts), lambda p: F.concat(d, p))))
    ordered = F.transform(F.array_distinct(keys), lambda k: F.struct((-F.length(k)).alias("n"), k.alias("key")))
    return F.transform(F.array_sort(ordered), lambda o: o["key"])


def _bit_value(at: Column) -> Column:
    return F.element_at(F.array(*(F.lit(2**k) for k in range(_DIGIT_BITS))), (at % _DIGIT_BITS + 1).cast("int"))


class BloomFilter:
    """``bits`` bits with ``hashes`` probes per key, held as text with six bits per character."""

    def __init__(self, bits: int, hashes: int, seed: int):
        self.bits, self.hashes, self.seed, self.text = bits, hashes, seed, b""

    def _places(self, key: Column) -> list[Column]:
        a, b = (F.pmod(F.xxhash64(key, F.lit(2 * self.seed + k)), F.lit(self.bits)) for k in (0, 1))
        return [F.pmod(a + b * F.lit(i), F.lit(self.bits)) for i in range(self.hashes)]

    def fill(self, keys: DataFrame) -> BloomFilter:
        """Set the bits of ``keys.key``; only whole characters, at most ``bits / 6``, reach the driver."""
        places = keys.select(F.explode(F.array(*self._places(F.col("key")))).alias("at"))
        digits = places.groupBy(F.floor(F.col("at") / _DIGIT_BITS).alias("digit")).agg(
            F.bit_or(_bit_value(F.col("at"))).alias("value"))
        text = bytearray(b"0" * (self.bits // _DIGIT_BITS + 1))  # character 48 + value
        for digit, value in digits.collect():
            text[digit] = 48 + value
        self.text = bytes(text)
        return self

    def holds(self, key: Column) -> Column:
        data = F.lit(bytearray(self.text))
        digit = lambda at: F.ascii(F.substring(data, (F.floor(at / _DIGIT_BITS) + 1).cast("int"), F.lit(1)).cast("string")) - 48
        bit = lambda at: digit(at).bitwiseAND(_bit_value(at)) > 0
        return reduce(Column.__and__, map(bit, self._places(key)))


class SharedFilter:
    """Bloom filters of at most ``MAX_BITS`` that share the keys among them by hash."""

    def __init__(self, bits: int, hashes: int, seed: int):
        n = -(-bits // MAX_BITS)
        self.parts = [BloomFilter(-(-bits // n), hashes, seed) for _ in range(n)]

    def _takes(self, part: int, key: Column) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(-1)), F.lit(len(self.parts))) == part

    def fill(self, keys: DataFrame) -> SharedFilter:
        for i, part in enumerate(self.parts):
            part.fill(keys.where(self._takes(i, F.col("key"))) if len(self.parts) > 1 else keys)
        return self

    def holds(self, key: Column) -> Column:
        out = self.parts[0].holds(key)
        for i, part in enumerate(self.parts[1:], 1):
            out = F.when(self._takes(i, key), part.holds(key)).otherwise(out)
        return out


class FilterCascade:
    """Exact membership of a list among the keys of a universe."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        """``listed`` and ``universe`` have a column ``key``; both are read once per level."""
        marked = stored(listed.select("key", F.lit(True).alias("on_list")).unionByName(
            universe.select("key", F.lit(False).alias("on_list"))).groupBy("key").agg(F.max("on_list").alias("on_list")), "keys")
        inside, outside = marked.where("on_list").select("key"), marked.where("not on_list").select("key")
        self.levels: list[SharedFilter] = []
        n, others = inside.count(), outside.count()
        while n:
            # The first level lets through about as many unlisted keys as there are listed ones; later ones half.
            passing = 0.5 if self.levels else min(0.5, n / max(others, 1))
            bits = max(64, math.ceil(-n * math.log(passing) / math.log(2) ** 2))
            level = SharedFilter(bits, max(1, round(-math.log2(passing))), len(self.levels)).fill(inside)
            self.levels.append(level)
            inside, outside = stored(outside.where(level.holds(F.col("key"))), "passing"), inside
            n, others = inside.count(), n

    def holds(self, key: Column) -> Column:
        """Whether ``key``, a member of the universe, is listed."""
        out = F.lit(len(self.levels) % 2 == 1)
        for place, level in reversed([*enumerate(self.levels)]):
            out = F.when(~level.holds(key), F.lit(place % 2 == 1)).otherwise(out)
        return out


def judge_urls(pages: DataFrame, blocked: DataFrame, allowed: DataFrame, url: str = "url") -> DataFrame:
    """Each row of ``pages`` as ``row``, with ``host, path, rule, verdict``.

    ``blocked`` and ``allowed`` have one column ``key`` with rules like ``example.net/en/``.  A rule fits
    its host and all subdomains if the url's path starts with the rule's path.  The longest fitting rule
    decides (blocking if it is on both lists); a url that no rule fits is allowed, with a null ``rule``.
    Null urls and those without ``://`` have an empty host and path.  Null rules are left out."""
    rules = blocked.select("key").unionByName(allowed.select("key")).where("key is not null")
    rule_host = F.substring_index("key", "/", 1)
    shapes = rules.groupBy((F.length("key") - F.length(rule_host)).alias("path_length")).agg(
        F.max(F.size(F.split(rule_host, r"\."))).alias("labels")).collect()  # few: one row per path length
    lengths, labels = sorted(s.path_length for s in shapes), max((s.labels for s in shapes), default=1)
    host, path = host_and_path(F.col(f"`{url}`"))
    parts = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("row"), host.alias("host"),
                         path.alias("path"))
    keyed = parts.select("row", "host", "path", offers(F.col("host"), F.col("path"), lengths, labels).alias("offers"))
    universe = stored(keyed.select(F.explode("offers").alias("key")).distinct(), "universe")
    block, allow = (FilterCascade(x.where("key is not null"), universe) for x in (blocked, allowed))
    fitting = F.filter("offers", lambda k: block.holds(k) | allow.holds(k))
    found = keyed.select("row", "host", "path", F.try_element_at(fitting, F.lit(1)).alias("rule"))
    return found.select("row", "host", "path", "rule", F.when(block.holds(F.col("rule")), "block").otherwise("allow")
                        .alias("verdict"))
