"""Personal data in text, by labelers that vote and a classifier that learns from their agreement.

Patterns propose spans. Those of the four strict kinds (e-mail address, IP address, payment card, phone
number with country code) are always reported. Wider patterns propose more: phone numbers without
country code, and credentials. Labelers vote on every proposed span by its form, by lists of what is in use
and by the words before it, or abstain; so they do on strict matches that turn out invalid, which are never
reported but show what false spans look like. Expectation-maximisation over the counts of all vote patterns
estimates how reliable each labeler is, without any labelled data; the resulting probabilities train a
classifier on each span's features and evidence, and it decides which of the wider spans are reported.

Everything is DataFrame expressions. What reaches the driver is one row for each combination of votes and
for each feature value, whatever the number of texts.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strict patterns. Each gives the leftmost matches that don't overlap; a look behind keeps a run of
#: characters that failed once from being tried again from its middle.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Wider patterns.
WIDE = {
    "phone": r"(?<![0-9+().-])(?<![0-9+().-] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
    "secret": r"(?i)\b(?:password|passwd|token|secret|api_?key)\b ?[=:] ?\"?[^\s\"]{6,}+|\bAKIA[0-9A-Z]{16}\b",
}
KINDS = ["email", "ip", "card", "phone", "secret"]

_OTHER = r"\b(?:version|isbn|page|figure|table|section|chapter|part|model|example|serial|sku|order|invoice|tracking|ticket)\b"
#: Words before a span, on its line, that speak for personal data; the nearest one counts.
CUES = r"(?i)\b(?:call|phone|tel|mobile|fax|mail|contact|card|visa|login|user|address|server|host)\b(?!.*" + _OTHER + r")[^\n]*$"
OTHER_CUES = f"(?i){_OTHER}[^\\n]*$"

_DOMAINS = """com org net edu gov mil int info biz name pro app dev online site shop xyz tech cloud ac ad ae af ag ai al am ao aq ar
as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg ch ci ck cl cm cn co cr cu cv cw cx cy
cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr
ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me
mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps
pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr
tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw"""
_AREAS = """201-210 212-220 223-229 231 234-236 239 240 242 246 248-254 256 257 260 262-264 267-270 272 274 276 279 281 283 284 289
301-310 312-321 323-327 329-332 334 336 337 339-341 343 345-347 350-354 357 360 361 363-365 367-369 380 382 385 386 401-410
412-419 423-425 428 430-432 434-438 440-443 445 447 448 450 457 458 463 464 468-470 472-475 478-480 484 501-510 512-520 530
531 534 539-541 548 551 557 559 561-564 567 570-575 579-582 584-587 601-610 612-621 623 624 626 628-631 636 639-641 645-647
649-651 656-662 664 667 669-672 678-684 686 689 701-709 712-721 724-728 730-732 734 737 738 740 742 743 747 753 754 757 758
760 762 763 765 767 769-775 778-782 784-787 800-810 812-821 825 826 828-833 835 837-840 843-845 847-850 854-870 872 873
876-879 888 901-910 912-920 925 928-931 934 936-943 945 947-949 951 952 954 956 959 970-973 975 978-980 983-986 989"""
_COUNTRIES = (r"1|7|2(?:[07]|1[1-368]|[2-6]|9[01789])|3(?:[0-469]|5|7[0-8]|8[0-35-79])|4(?:[013-9]|2[013])|5|6(?:[0-6]|7[02-9]|8[0-35-9]|9[0-2])"
              r"|8(?:[1246]|5[02356]|8[06]|[07]0)|9(?:[0-58]|6[0-8]|7[0-79]|9[2-68])")


def _numbers(ranges: str) -> str:
    """All numbers of a list of numbers and ranges, as alternatives of a pattern."""
    ends = [(part.split("-")[0], part.split("-")[-1]) for part in ranges.split()]
    return "|".join(str(n) for first, last in ends for n in range(int(first), int(last) + 1))


#: By source of a span, what speaks for it and against it: domains, issuers, country and area codes in use, addresses
#: in public or private networks, and the marks of known credentials and of placeholders.
LISTED = {
    "email": (rf"(?i)\.(?:{'|'.join(_DOMAINS.split())})$", ""),
    "ip": (r"^0*(?!127\.)(?:[1-9][0-9]?|1[0-9][0-9]|2[01][0-9]|22[0-3])\.", ""),
    "card": (r"^(?:4|5[1-5]|2[2-7]|3[04-9]|6[0245])", ""),
    "phone": (rf"^\+(?:{_COUNTRIES})", ""),
    "wide phone": (rf"^\(?(?:{_numbers(_AREAS)})", ""),
    "wide secret": (r"AKIA[0-9A-Z]{16}|gh[opsu]_|\bsk-|\bxox[abp]-|\bAIza|\beyJ",
                    r"(?i)[=:] ?\"?(?:[<$%{\[]|your|example|change|placeholder|required|invalid|incorrect|expired|string|none\b|null\b|x{4}|\*{4})"),
}
#: What wide spans look like when they are well formed: numbers that can be dialled, and values unlike a plain word.
FORMS = {
    "wide phone": r"^\(?[2-9][0-8][0-9]\)?[ .-][2-9](?!11)[0-9]{2}",
    "wide secret": r"[=:] ?+\"?+(?:.*[0-9]|.*[^\p{L}0-9/'-].*\p{L}|.*\p{Ll}\p{Lu})|^AKIA",
}
VOTES = ["form", "list", "context", "mix"]
FEATURES = ["size", "digits", "before", "form", "list", "context"]
#: For each labeler, the chance of a vote for personal data on such data and on anything else, before any is counted.
#: Plain words seldom look like a credential, but many numbers look like one that can be dialled.
EXPECTED = {"form": (0.97, 0.6), "list": (0.95, 0.4), "context": (0.97, 0.1), "mix": (0.97, 0.9), "form of wide secret": (0.97, 0.15)}

_SPAN = ("array<struct<kind:string,start:int,end:int,strict:boolean,source:string,form:int,list:int,context:int,mix:int,"
         "size:string,digits:string,before:string>>")


def _with(value: Column, use) -> Column:
    """``use(value)``, with value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits' checksum is right: from the end, every other digit counts twice."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda c: F.coalesce(c.try_cast("int"), F.lit(0)))
    added = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(added, F.lit(0), lambda total, n: total + n) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """Whether a strict match is reported."""
    size = F.length(_digits(value))
    if kind == "ip":
        numbers = F.transform(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")))
        return F.forall(numbers, lambda n: (F.length(n) < 4) & (F.coalesce(n.try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return size.between(13, 19) & F.when(size.between(13, 19), _luhn(value)).otherwise(False)
    if kind == "phone":
        return size.between(9, 15)
    return F.lit(True)


def _matches(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """All matches as spans, with votes and features. Offsets count characters.

    Numbers with too few or too many digits for a payment card, as most are, are left out.
    """
    source = kind if strict else f"wide {kind}"
    known, other = LISTED[source]

    def span(gap: Column, value: Column, start: Column) -> Column:
        before = F.right(gap, F.lit(60))
        size, digits = F.length(value), F.length(_digits(value))
        return F.struct(
            F.lit(kind).alias("kind"), start.cast("int").alias("start"), (start + size).cast("int").alias("end"),
            (_valid(kind, value) if strict else F.lit(False)).alias("strict"),
            F.lit(source).alias("source"),
            F.when(digits.between(13, 19) if kind == "card" else F.lit(True),
                   (_valid(kind, value) if strict else value.rlike(FORMS[source])).cast("int")).alias("form"),
            F.when(value.rlike(known), 1).when(value.rlike(other) if other else F.lit(True), 0).alias("list"),
            F.when(before.rlike(CUES), 1).when(before.rlike(OTHER_CUES), 0).alias("context"),
            F.when(F.length(F.regexp_replace(value, "(.)\\1{3,}", "")) < size / 2, 0).otherwise(1).alias("mix"),
            F.floor(F.least(size, F.lit(64)) / 4).cast("string").alias("size"),
            F.floor(4 * digits / size).cast("string").alias("digits"),
            F.when(F.length(before) == 0, "start").when(before.rlike(r"\s$"), "blank").otherwise("other").alias("before"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        return F.struct((begin + F.length(pair["value"])).alias("at"),
                        F.concat(done["spans"], F.array(span(pair["gap"], pair["value"], begin)).cast(_SPAN)).alias("spans"))

    def located(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        pairs = F.zip_with(gaps, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
        return F.when(F.size(found) > 0, F.aggregate(pairs, start, add, lambda done: done["spans"])).otherwise(
            F.array().cast(_SPAN))

    spans = _with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)
    return F.filter(spans, lambda s: s["form"].isNotNull()) if kind == "card" else spans


def _apart(wide: Column, strict: Column) -> Column:
    """The wide spans that reach beyond every valid strict one."""
    return F.filter(wide, lambda w: ~F.exists(strict, lambda s: s["strict"] & (s["start"] <= w["start"]) & (w["end"] <= s["end"])))


def reliabilities(counts: list[tuple[tuple, int]], rounds: int = 50) -> dict[tuple, float]:
    """Probability that a span is personal data, for each combination of source and votes.

    Two-class expectation-maximisation: a labeler has one chance to vote 1 on personal data and another on
    anything else, and each source of spans its own share of personal data. Form and list are judged by source,
    as each has its own patterns; context and mix over all sources. Null votes say nothing. What is expected of
    a labeler weighs as much as all its votes, so that the classes keep their meaning.
    """
    cast = defaultdict(list)
    for key, n in counts:
        for name, vote in zip(VOTES, key[1:]):
            if vote is not None:
                cast[f"{name} of {key[0]}" if name in ("form", "list") else name].append((key, vote, n))
    right = {labeler: EXPECTED.get(labeler, EXPECTED[labeler.split()[0]]) for labeler in cast}
    expected, share, chance = dict(right), defaultdict(lambda: 0.5), {}
    for _ in range(rounds):
        odds = {key: share[key[0]] / (1 - share[key[0]]) for key, _ in counts}
        for labeler, votes in cast.items():
            hit, false = right[labeler]
            for key, vote, _ in votes:
                odds[key] *= hit / false if vote else (1 - hit) / (1 - false)
        chance = {key: x / (1 + x) for key, x in odds.items()}
        for labeler, votes in cast.items():
            weight, yes = sum(n for *_, n in votes) + 1, sum(chance[key] * n for key, _, n in votes)
            hits = sum(chance[key] * vote * n for key, vote, n in votes)
            right[labeler] = ((hits + weight * expected[labeler][0]) / (yes + weight),
                              (sum(vote * n for _, vote, n in votes) - hits + weight * expected[labeler][1]) / (2 * weight - 1 - yes))
        for source in {key[0] for key, _ in counts}:
            own = [(chance[key], n) for key, n in counts if key[0] == source]
            total = sum(n for _, n in own) + 1
            share[source] = (sum(p * n for p, n in own) + total / 2) / (2 * total - 1)
    return chance


def train_classifier(counts: list[dict]) -> dict[str, float]:
    """Log odds by source and feature value, from the numbers of spans by votes and features and what their votes say.

    Logistic regression, since much of the evidence comes together and would else count twice.
    """
    votes: dict[tuple, int] = defaultdict(int)
    for r in counts:
        votes[r["source"], *[r[c] for c in VOTES]] += r["count"]
    chance = reliabilities(sorted(votes.items(), key=str))
    wanted = np.array([chance[r["source"], *[r[c] for c in VOTES]] for r in counts])
    number = np.array([r["count"] for r in counts], float)
    keys = [[r["source"], *[f"{r['source']} {f}={r[f]}" for f in FEATURES]] for r in counts]
    names = sorted({"", *[key for own in keys for key in own]})
    has = np.array([np.isin(names, own) for own in keys], float).reshape(-1, len(names))
    # The curvature is never greater than this, so each step improves the fit.
    step = np.linalg.inv(has.T @ (has * number[:, None]) / 4 + 0.1 * np.eye(len(names)))
    odds = np.zeros(len(names))
    for _ in range(300):
        odds += step @ (has.T @ (number * (wanted - 1 / (1 + np.exp(-has @ odds)))) - 0.1 * odds)
    return dict(zip(names, odds.tolist()))


def _proposed(text: Column) -> Column:
    """All spans that the patterns propose. Every pattern needs a digit or one of a few signs, which most texts lack."""
    strict = F.concat(*[_matches(text, kind, pattern, True) for kind, pattern in STRICT.items()])
    wide = F.concat(*[_matches(text, kind, pattern, False) for kind, pattern in WIDE.items()])
    return F.when(text.rlike("[0-9@=:]"), _with(strict, lambda s: F.concat(s, _apart(wide, s)))).otherwise(
        F.array().cast(_SPAN))


def personal_data(docs: DataFrame, text_column: str = "text") -> Column:
    """Column for rows of ``docs``: the text's spans of personal data, as kind, start, end (exclusive) and strict.

    Offsets count characters. Spans are sorted by kind, in the order of ``KINDS``, and start. Null and empty
    texts have none. The votes of all rows of ``docs`` are counted first, to train the classifier.
    """
    spans = _proposed(F.coalesce(F.col(text_column), F.lit("")))
    each = docs.select(F.explode(spans).alias("s")).select("s.*")
    odds = train_classifier([r.asDict() for r in each.groupBy("source", "size", "digits", "before", *VOTES).count().collect()])
    learnt = F.create_map(*[F.lit(x) for pair in odds.items() for x in pair])

    def reported(span: Column) -> Column:
        score = F.coalesce(learnt[span["source"]], F.lit(0.0))
        for feature in FEATURES:
            value = F.coalesce(span[feature].cast("string"), F.lit("None"))
            score = score + F.coalesce(learnt[F.concat(span["source"], F.lit(f" {feature}="), value)], F.lit(0.0))
        return span["strict"] | (span["source"].startswith("wide") & (score > 0))

    order = F.create_map(*[F.lit(x) for pair in zip(KINDS, range(len(KINDS))) for x in pair])
    sortable = F.transform(F.filter(spans, reported), lambda s: F.struct(
        order[s["kind"]].alias("order"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["strict"].alias("strict")))
    return F.transform(F.sort_array(sortable), lambda s: F.struct(
        *[s[c].alias(c) for c in ("kind", "start", "end", "strict")]))


def masked(text: Column, spans: Column) -> Column:
    """The text with its spans replaced by their kinds in angle brackets.

    Spans that overlap are replaced as one, named after the first and, of those that start together, the longest.
    """
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("before"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(done: Column, s: Column) -> Column:
        part = F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] < done["at"], done["text"]).otherwise(part).alias("text"))

    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, add, lambda done: F.concat(
        done["text"], F.substring(text, done["at"] + 1, F.length(text))))).otherwise(text)
