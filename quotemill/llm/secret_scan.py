"""Secret detection in documents, with a random forest to filter out false positives.

A high-recall regex extracts candidates: private keys, passwords in URLs, assigned values and long
unbroken strings. Features include each candidate's length, character class transitions, dictionary
word coverage, document path and surrounding words. A forest trained on labelled findings then
separates secrets from hashes, identifiers and placeholders. Only built-in Spark functions are used.

Null or empty texts yield no candidates, and a null path provides no signal. Duplicate rows each
produce their own findings. Training findings without a label or a candidate are ignored; if none
remain, every candidate is reported with probability 1.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    expr,
    floor,
    get,
    isnotnull,
    left,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    right,
    sha2,
    split,
    struct,
    xxhash64,
)

from quotemill.llm.corpus import null_to_empty
from quotemill.llm.forest import RandomForest, Node, train_forest
from quotemill.runtime import materialize

DICTIONARY_WORDS = 4096
MIN_PROBABILITY = 0.5

# In order: a private key body, a password in a URL, the right-hand side of an assignment, and a
# long run of characters typical of keys and tokens.
CANDIDATE_PATTERNS = (
    r"(?<=PRIVATE KEY-----\s{1,2})[A-Za-z0-9+/][A-Za-z0-9+/=\s]{30,}[A-Za-z0-9+/=]",
    r"(?<=:)[^\s:/@]{4,}+(?=@[A-Za-z0-9])",
    r"""(?<=[=:][ \t]{0,2}["']?)(?!//)[!#-&(-+\--:<-~]{8,}+""",
    r"[A-Za-z0-9+/_-]{20,}+(?:\.[A-Za-z0-9+/_-]{10,}+){0,2}={0,2}",
)
# Keywords that typically precede a credential, and those that precede a false positive.
SECRET_KEYWORDS = (
    "auth|bearer|credential|key|passphrase|passwd|password|pwd|secret|token"
)
BENIGN_KEYWORDS = (
    r"checksum|commit|digest|etag|hash|integrity|md5|revision|sha\d|uuid|[\W_]id\b"
)
# Placeholder values used in templates and documentation.
PLACEHOLDER_PATTERN = (
    r"change.?me|dummy|example|placeholder|redacted|sample|your|xxxx|\*{4}|^[<$%{]"
)
# Key and token prefixes of well-known services.
KEY_PREFIXES = (
    r"^(AIza|AKIA|ASIA|eyJ|gh[opsru]_|github_pat_|glpat-|[rs]k_live_|sk-|xox[abprs]-)"
)
# Path fragments that suggest sample data, and those that suggest real configuration.
SAMPLE_PATHS = r"\bdocs?\b|example|fixture|lock|mock|readme|sample|test"
SETTINGS_PATHS = r"config|credential|deploy|\.env|prod|secret|settings"

_CONTEXT_CHARACTERS = 40
_WORD_LETTERS = (3, 10)
_RATIO_BINS = 20


def find_candidates(docs: DataFrame, path: Column | None = None) -> DataFrame:
    """Extract each ``candidate`` with its 0-based character offset ``start``, ``path`` and context.

    ``before`` and ``after`` hold the surrounding characters, truncated at adjacent candidates. Once
    labelled with ``is_secret`` during triage, these rows are the input to `train_scanner`.
    """
    # Candidates never start mid-word, so the lookbehind skips all four patterns at most positions.
    pattern = f"(?<![A-Za-z0-9])(?:{'|'.join(CANDIDATE_PATTERNS)})"
    matched = docs.select(
        monotonically_increasing_id().alias("row_no"),
        "doc_id",
        (lit(None) if path is None else path).cast("string").alias("path"),
        regexp_extract_all("text", lit(pattern), 0).alias("matches"),
        "text",
    ).filter(F.size("matches") > 0)
    exploded = matched.withColumn("gaps", split("text", pattern)).select(
        "*", posexplode("matches").alias("number", "candidate")
    )
    gap_before = get("gaps", "number")
    gap_after = get("gaps", col("number") + 1)
    with_context = materialize(
        exploded.select(
            "row_no",
            "number",
            (F.length(gap_before) + F.length("candidate")).alias("advance"),
            "doc_id",
            "path",
            "candidate",
            right(gap_before, lit(_CONTEXT_CHARACTERS)).alias("before"),
            left(gap_after, lit(_CONTEXT_CHARACTERS)).alias("after"),
        )
    )
    end = F.sum("advance").over(Window.partitionBy("row_no").orderBy("number"))
    start = (end - F.length("candidate")).alias("start")
    return with_context.select("doc_id", start, "candidate", "path", "before", "after")


def build_dictionary(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """Return the top ``size`` words of 3 to 10 ASCII letters by document frequency."""
    pattern = r"(?<![A-Za-z0-9])[A-Za-z]{%d,%d}+(?![A-Za-z0-9])" % _WORD_LETTERS
    words = array_distinct(regexp_extract_all("text", lit(pattern), 0))
    by_word = docs.select(explode(words).alias("word")).groupBy(
        lower("word").alias("word")
    )
    return [
        row.word for row in by_word.count().orderBy(desc("count"), "word").take(size)
    ]


def with_features(candidates: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """Add a ``features`` struct of small integers used as input to the random forest."""
    value = col("candidate")
    length = F.length("candidate")
    path, before, after = (
        lower(null_to_empty(name)) for name in ("path", "before", "after")
    )
    preceding_words = regexp_extract(before, r"(?:\W*+\w++){0,2}\W*+$", 0)

    def bin_ratio(numerator: Column) -> Column:
        return F.round(_RATIO_BINS * (numerator / length))

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    features = {
        "length": floor(4 * log2(length)),
        "transitions": bin_ratio(
            count_matches("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+") - 1
        ),
        "repeats": bin_ratio(count_matches(r"(.)(?=\1)")),
        "digits": bin_ratio(count_matches("[0-9]")),
        "coverage": bin_ratio(_count_covered_bytes(dictionary)),
        "key_prefix": value.rlike(KEY_PREFIXES),
        "placeholder": lower(value).rlike(PLACEHOLDER_PATTERN),
        "sample_path": path.rlike(SAMPLE_PATHS),
        "settings_path": path.rlike(SETTINGS_PATHS),
        "secret_word": preceding_words.rlike(SECRET_KEYWORDS),
        "harmless_word": preceding_words.rlike(BENIGN_KEYWORDS),
        "in_address": before.rlike(r"://\S*:$") & after.startswith("@"),
    }
    feature_cols = (column.cast("int").alias(name) for name, column in features.items())
    with_bytes = candidates.withColumn("_letters", lower(value).cast("binary"))
    return with_bytes.withColumn("features", struct(*feature_cols)).drop("_letters")


@dataclass(frozen=True)
class SecretScanner:
    """A trained random forest and the dictionary used to compute its training features."""

    forest: RandomForest
    dictionary: Sequence[str]

    def rate(self, candidates: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` that each candidate is a secret."""
        featurized = with_features(candidates, self.dictionary)
        assembled = featurized.withColumn("features", array("features.*"))
        probability = self.forest.probability(col("features"))
        return assembled.withColumn("probability", probability).drop("features")

    def scan(
        self,
        docs: DataFrame,
        path: Column | None = None,
        min_probability: float = MIN_PROBABILITY,
    ) -> DataFrame:
        """Return each likely secret's ``start``, ``length`` and digest, without its plaintext."""
        scored = self.rate(find_candidates(docs, path)).select(
            "doc_id",
            "start",
            F.length("candidate").cast("long").alias("length"),
            sha2("candidate", 256).alias("secret_sha256"),
            "probability",
        )
        # Materialize first so that the filter does not evaluate the forest a second time.
        return materialize(scored).filter(col("probability") >= min_probability)


def train_scanner(
    findings: DataFrame, dictionary: Sequence[str], seed: int = 0
) -> SecretScanner:
    """Train on all labelled ``findings``: rows from `find_candidates` with ``is_secret`` added."""
    columns = ["candidate", "path", "before", "after", "is_secret"]
    valid = findings.select(columns).filter(
        isnotnull("is_secret") & (F.length("candidate") > 0)
    )
    examples = materialize(
        with_features(valid, dictionary).select(
            xxhash64(*columns).alias("example"),
            array("features.*").alias("features"),
            col("is_secret").cast("boolean").alias("label"),
        )
    )
    forest = (
        RandomForest(1, [Node(1.0)])
        if examples.isEmpty()
        else train_forest(examples, seed=seed)
    )
    return SecretScanner(forest, dictionary)


def _count_covered_bytes(dictionary: Sequence[str]) -> Column:
    """Count the bytes of ``_letters`` covered by at least one dictionary word match."""
    literals = [
        f"'{word.lower()}'" for word in dictionary if word.isascii() and word.isalpha()
    ]
    if not literals:
        return lit(0)
    min_length, max_length = _WORD_LETTERS
    is_word = f"string(substring(_letters, skip + 1, size)) IN ({', '.join(literals)})"
    longest_match = f"""coalesce(array_max(filter(
        sequence({min_length}, {max_length}), size -> skip + size <= length(_letters) AND {is_word}
    )), 0)"""
    return expr(f"""
        aggregate(
            transform(
                sequence(0, length(_letters) - 1),
                skip -> named_struct('start', skip, 'stop', skip + {longest_match})),
            named_struct('covered', 0, 'reach', 0),
            (seen, word) -> named_struct(
                'covered', seen.covered + greatest(word.stop - greatest(word.start, seen.reach), 0),
                'reach', greatest(word.stop, seen.reach)),
            seen -> seen.covered)""")
