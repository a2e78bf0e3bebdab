"""Quality rules over texts: SQL expressions, applied as a short-circuit cascade."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.llm.common import stored, texts

#: White space: blank, tab, line feed, vertical tab, form feed, carriage return. SQL has no escape \f.
SPACE = r" \t\n\u000B\u000C\r"

#: Statistics of a text in SQL, each from the columns before it.
STATISTICS = {
    "words": rf"filter(split(text, '[{SPACE}]+'), w -> w != '')",
    "lines": rf"filter(split(text, '\n', -1), l -> translate(l, '{SPACE}', '') != '')",
    "n_words": "cast(size(words) as bigint)",
    "n_lines": "cast(size(lines) as bigint)",
    "word_chars": rf"cast(length(translate(text, '{SPACE}', '')) as bigint)",
    "n_symbols": "cast(length(text) - length(translate(text, '#*$%&|<>', '')) as bigint)",
    "n_dup_lines": "cast(size(lines) - size(array_distinct(lines)) as bigint)",
    # A hash of each run of three words.
    "runs": """if(size(words) < 3, cast(array() as array<bigint>), transform(
        sequence(0, size(words) - 3), i -> xxhash64(get(words, i), get(words, i + 1), get(words, i + 2))))""",
    # The runs with their positions in order of hash, where any run repeats.
    "ordered_runs": """if(size(array_distinct(runs)) = size(runs), null,
        sort_array(transform(runs, (h, i) -> named_struct('h', h, 'i', i))))""",
    # Positions of the runs that occur twice or more.
    "repeated_runs": """sort_array(transform(filter(ordered_runs, (r, k) ->
        r.h <=> get(ordered_runs, k - 1).h or r.h <=> get(ordered_runs, k + 1).h), r -> r.i))""",
    # A run adds the words that the repeated run before it doesn't cover.
    "n_repeat_words": """coalesce(aggregate(repeated_runs, named_struct('n', 0L, 'at', -3),
        (a, p) -> named_struct('n', a.n + least(3, p - a.at), 'at', p), a -> a.n), 0L)""",
}
#: What each statistic needs besides the text.
NEEDS = {
    "n_words": ["words"], "n_lines": ["lines"], "n_dup_lines": ["lines"], "runs": ["words"],
    "ordered_runs": ["runs"], "repeated_runs": ["ordered_runs"], "n_repeat_words": ["repeated_runs"],
}


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a SQL condition over the statistics named in ``uses``; null counts as false."""

    name: str
    rejects: str
    uses: tuple[str, ...]


#: Rules for what is hardly a text at all.
BASE_RULES = (
    Rule("few words", "n_words < 50", ("n_words",)),
    Rule("repeated word runs", "100 * n_repeat_words > 50 * n_words", ("n_words", "n_repeat_words")),
)
#: Rules for texts that aren't prose.
PROSE_RULES = (
    Rule("many symbols", "10 * n_symbols > n_words", ("n_words", "n_symbols")),
    Rule("repeated lines", "2 * n_dup_lines > n_lines", ("n_lines", "n_dup_lines")),
    Rule("word length", "word_chars < 2 * n_words or word_chars > 20 * n_words", ("n_words", "word_chars")),
)


def needed(names: Sequence[str]) -> list[str]:
    """The named statistics and what they need, each after what it is made from."""
    wanted = list(names)
    for name in wanted:
        wanted += [n for n in NEEDS.get(name, ()) if n not in wanted]
    return [n for n in STATISTICS if n in wanted]


def condition(rule: Rule, text: str) -> str:
    """``rule`` as one SQL condition over the SQL expression ``text``.

    Statistics are variables of one-element lambdas, so each is computed once and
    only when the condition is reached.
    """
    body = f"coalesce({rule.rejects}, false)"
    for name in reversed(needed(rule.uses)):
        body = f"transform(array({STATISTICS[name]}), {name} -> {body})[0]"
    return f"transform(array(coalesce({text}, '')), text -> {body})[0]"


def by_rejection_per_cost(texts: DataFrame, rules: Sequence[Rule], sample_rows: int = 2000) -> list[Rule]:
    """Order rules so that those which reject most rows per second come first.

    Both figures come from up to ``sample_rows`` rows with a ``text``. Each rule
    runs twice, so that its time holds no compiling, and the time of a job that
    asks nothing is taken off. A row is rejected when any rule rejects it, so the
    sample decides the time taken, never the result.
    """
    sample = stored(texts.select("text").limit(sample_rows)).persist()

    def timed(condition: str) -> tuple[int, float]:
        asked = sample.selectExpr(f"count_if({condition})")
        asked.first()
        began = time.perf_counter()
        rejected = asked.first()[0]
        return rejected, time.perf_counter() - began

    nothing = timed("text is null")[1]
    gain = {}
    for rule in rules:
        rejected, seconds = timed(condition(rule, "text"))
        gain[rule.name] = rejected / max(seconds - nothing, 1e-3)
    sample.unpersist()
    return sorted(rules, key=lambda r: -gain[r.name])


def quality_filter(
    docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + PROSE_RULES, text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their columns.

    Each rule is computed only for rows that passed the rules before it. A null
    text counts as empty and fails the rule on few words.
    """
    for rule in by_rejection_per_cost(docs.select(docs[text_col].alias("text")), rules):
        docs = docs.where(f"not {condition(rule, f'`{text_col}`')}")
    return docs


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, the statistics, base_failed and kept.

    ``base_failed`` is true where a base rule rejects the text, ``kept`` where no
    rule does; the rules on prose run in their order of rejection per cost and
    stop at the first that rejects. A null text has no words and fails.
    """
    own = texts(docs, id_col, text_col)
    rules = by_rejection_per_cost(own, PROSE_RULES)
    counted = own
    for name in needed([u for r in BASE_RULES + PROSE_RULES for u in r.uses]):
        counted = counted.selectExpr("*", f"{STATISTICS[name]} as {name}")
    base = " or ".join(f"coalesce({r.rejects}, false)" for r in BASE_RULES)
    cascade = " ".join(f"when {r.rejects} then false" for r in rules)
    return counted.selectExpr(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", f"{base} as base_failed"
    ).selectExpr("*", f"case when base_failed then false {cascade} else true end as kept")
