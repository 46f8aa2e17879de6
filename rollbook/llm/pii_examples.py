"""Generate synthetic training examples for the PII model from an unlabelled corpus.

Random values in PII formats, and in similar non-PII formats, are inserted between passages of the corpus. None of the
values come from real people.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    nullif,
    pmod,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from rollbook.llm.pii_candidates import NEGATIVE_CUES, CUES

# The character set for each placeholder in a shape (format template).
ALPHABETS = {
    "#": digits,
    "?": ascii_lowercase,
    "^": ascii_uppercase,
    "%": digits + "abcdef",
}

# Shapes that are PII unless a preceding cue indicates otherwise.
DISTINCT_SHAPES = {
    "email": (
        "?????.????@?????.???",
        "?????? [at] ????? [dot] ???",
        "????##(at)?????.??",
        "???.???[AT]????[DOT]???",
    ),
    "ip": (
        "1##.##.1##.#",
        "2%%%:%%%:%%%%:%:%%:%%%%:%%%:%%%%",
        "2%%%:%%%::%%%%:%%",
        "fe80::%%%%:%%%%:%%%%:%%%%",
    ),
    "phone": (
        "+# (###) ###-####",
        "(###) ###-####",
        "(0##) #######",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "^^## #### #### #### #### ##",
        "^^## ^^^^ #### #### #### ##",
        "^^####################",
    ),
}
# Shapes that are PII only when preceded by a matching cue.
AMBIGUOUS_SHAPES = {
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "##########",
        "###########",
        "###-####",
        "### ### ####",
        "0### #######",
        "0##/#######",
        "### ### ###",
    ),
    "ssn": ("#########", "### ## ####"),
}
# Shapes that are never PII: dates, times, amounts, versions, ISBNs, hashes and other identifiers.
NON_PII_SHAPES = (
    *(
        "####-##-##",
        "##.##.####",
        "##/##/####",
        "####-####",
        "##:##:##",
        "####-##-## ##:##:##",
    ),
    *(
        "##",
        "####",
        "######",
        "#.########",
        "######.##",
        "# ### ###",
        "## ## ## ## ## ## ## ##",
        "#### #### ####",
    ),
    *(
        "#.##.#",
        "##.#.#####.###",
        "3##.4##.###.###",
        "978-#-###-#####-#",
        "#-###-#####-#",
        "####################",
    ),
    *("%" * 40, "%" * 64, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"),
    *(
        "^^^^##^#^^#^##^^^#^^",
        "???_##########",
        "^-#########",
        "^^##^##^#^###^^#^###^#^^##^#^###^#^#^##^",
    ),
    *(
        "#" * 30,
        "#" * 60,
        "+# ### #### #### #### #### ##",
        "+#.###",
        "+## (#.#) ##.### ###.### ##.### ###.###",
    ),
)

_PASSAGE_CHARS = 40


def generate_synthetic_examples(
    docs: DataFrame, examples: int = 8000, max_passages: int = 256
) -> DataFrame:
    """Generate ``(text, spans)`` rows, each with one synthetic value between two passages sampled from ``docs``.

    At most ``max_passages`` passages are sampled. ``spans`` holds the value's ``(kind, start, end)`` if it is PII. If
    ``docs`` is empty, the values and their cues have no surrounding passages.
    """
    start_pos = (pmod(F.hash("text"), length("text")) + 1).cast("int")
    passage = regexp_replace(
        substring("text", start_pos, _PASSAGE_CHARS), r"[^\p{L}\s.,]+", " "
    )
    hashed_passages = docs.filter("text != ''").select(
        xxhash64("text").alias("luck"), passage.alias("passage")
    )
    sampled_passages = [
        row["passage"] for row in hashed_passages.orderBy("luck").take(max_passages)
    ]

    def choose(options: Column, *salts: Column | str) -> Column:
        return options[
            pmod(xxhash64("id", *map(lit, salts)), size(options)).cast("int")
        ]

    def fill_placeholder(char: Column, pos: Column) -> Column:
        branches = (
            when(char == key, choose(split(lit(alphabet), ""), pos))
            for key, alphabet in ALPHABETS.items()
        )
        return coalesce(*branches, char)

    cases = [
        struct(
            lit(kind).alias("kind"),
            lit(list(shapes)).alias("shapes"),
            lit(list(cues)).alias("cues"),
        )
        for kind, shapes, cues in _cases()
    ]
    contexts = split(lit("|".join(["", *sampled_passages])), r"\|")
    cue_separator = choose(lit([" ", ": ", " no. ", " is "]), "link")
    cue = concat(nullif(choose(col("case.cues"), "cue"), lit("")), cue_separator)
    prefix = concat(
        choose(contexts, "before"),
        choose(lit([" ", " ", "\n", ' "']), "gap"),
        coalesce(cue, lit("")),
    )
    value = array_join(
        transform(split(choose(col("case.shapes"), "shape"), ""), fill_placeholder), ""
    )
    suffix = concat(
        choose(lit([" ", ". ", ", ", "\n", '" ']), "end"), choose(contexts, "after")
    )
    return (
        docs.sparkSession.range(examples)
        .select("id", explode(array(choose(array(*cases), "case"))).alias("case"))
        .select(
            "case.kind",
            prefix.alias("before"),
            value.alias("value"),
            suffix.alias("after"),
        )
        .selectExpr(
            "*",
            "struct(kind, length(before) AS start, length(before || value) AS end) AS span",
        )
        .selectExpr(
            "before || value || after AS text",
            "IF(kind = '', array(), array(span)) AS spans",
        )
    )


def _cases() -> list[tuple[str, tuple[str, ...], tuple[str, ...]]]:
    """Return the ``(kind, shapes, cues)`` cases to sample uniformly. An empty kind marks a negative example."""
    cases = [("", NON_PII_SHAPES, ("",))] * 4 + [("", NON_PII_SHAPES, NEGATIVE_CUES)]
    cases += [("", NON_PII_SHAPES, CUES[kind]) for kind in ("phone", "card", "ip")]
    for kind, shapes in DISTINCT_SHAPES.items():
        cases += [(kind, shapes, ("",)), (kind, shapes, CUES[kind])]
    for kind, shapes in AMBIGUOUS_SHAPES.items():
        cases += [(kind, shapes, CUES[kind]), ("", shapes, ("",))]
        cases += [("", shapes + DISTINCT_SHAPES.get(kind, ()), NEGATIVE_CUES)]
    return cases
