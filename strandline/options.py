"""Options for the three mapping algorithms. Values are validated on construction."""

from dataclasses import dataclass, fields, replace
from math import inf

MIN_SEED_LEN = 8
MAX_SEED_LEN = 29
MAX_BARCODE_LEN = 63


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


def _require_non_negative(options) -> None:
    for field in fields(options):
        value = getattr(options, field.name)
        _require(
            not isinstance(value, int | float) or value >= 0,
            f"{field.name} must not be negative",
        )


def _replace_options(options, overrides: dict):
    unknown = set(overrides) - {field.name for field in fields(options)}
    _require(
        not unknown,
        f"{type(options).__name__} has no option {', '.join(sorted(unknown))}",
    )
    return replace(options, **overrides)


@dataclass(frozen=True)
class Scoring:
    """Affine gap scoring. A gap of k bases costs open + k * extend; a position with an ambiguous base scores -1."""

    match: int = 1
    mismatch: int = 4
    deletion_open: int = 6
    deletion_extend: int = 1
    insertion_open: int = 6
    insertion_extend: int = 1

    def __post_init__(self):
        _require_non_negative(self)
        _require(
            min(self.match, self.deletion_extend, self.insertion_extend) > 0,
            "match and extend must be positive",
        )

    @classmethod
    def of(
        cls, mismatch: int, gap_open: int, gap_extend: int, match: int = 1
    ) -> "Scoring":
        """Create a scoring scheme with the same penalties for insertions and deletions."""
        return cls(match, mismatch, gap_open, gap_extend, gap_open, gap_extend)

    def changed(self, **overrides) -> "Scoring":
        return _replace_options(self, overrides)

    @property
    def one_difference(self) -> int:
        """The maximum cost of a single edit. Competing hits within this margin of a hit's score count as close."""
        gap_cost = max(
            self.deletion_open + self.deletion_extend,
            self.insertion_open + self.insertion_extend,
        )
        return max(self.match + self.mismatch, gap_cost)


@dataclass(frozen=True)
class InsertSize:
    """An explicit insert size for inward-facing mates, used instead of estimating it.

    `std` defaults to a tenth of the mean, and the bounds to four standard deviations around the mean.
    """

    mean: float
    std: float | None = None
    high: int | None = None
    low: int | None = None

    def __post_init__(self):
        _require_non_negative(self)
        _require(self.mean > 0 and self.std != 0, "mean and std must be positive")


@dataclass(frozen=True)
class MappingOptions:
    """Options shared by all algorithms: read preprocessing, scoring, pairing and reporting."""

    drop_filtered: bool = False
    barcode_len: int = 0
    trim_quality: int = 0

    scoring: Scoring = Scoring()
    clip_5prime: int = 5
    clip_3prime: int = 5
    band_margin: int = 19
    """Extra diagonals searched on each side of the expected alignment band."""
    alt_aware: bool = True

    pair_mates: bool = True
    unpaired_penalty: int = 17
    insert_size: InsertSize | None = None
    max_insert: int = 10_000
    """Pairs further apart than this are excluded from insert size estimation."""
    min_model_pairs: int = 10
    model_batch: int = 0
    """Estimate insert sizes per batch of this many consecutive fragments, to track drift; 0 estimates them per run."""
    fallback_insert: int = 0
    """Maximum proper-pair insert size in a run with too few pairs for an estimate; 0 leaves such runs unpaired."""
    rescue_mates: bool = True
    """Search for a read's mate near each of its good hits that is still unpaired."""

    max_alternatives: int = 5
    """A hit with more close alternatives than this lists none."""
    all_hits: bool = False
    """Write competing hits as secondary records."""
    five_prime_first: bool = False
    """Mark the segment nearest the read's 5' end as primary instead of the highest-scoring one."""
    cap_split_quality: bool = True
    soft_clip_splits: bool = False
    splits_as_secondary: bool = False
    keep_remarks: bool = False
    """Append each read's FASTA/FASTQ comment to its SAM records."""

    def __post_init__(self):
        _require_non_negative(self)
        _require(
            self.barcode_len <= MAX_BARCODE_LEN,
            f"barcode_len must be at most {MAX_BARCODE_LEN}",
        )


@dataclass(frozen=True)
class SeededOptions(MappingOptions):
    """Seed-and-extend mapping, for reads from about 70 bases up to assembled sequences."""

    seed_len: int = 19
    min_score: int = 30
    piecewise: bool = False
    """Chain the seeds and align the regions between them separately; needed beyond a few thousand bases."""
    max_drift: int = 100
    max_chain_gap: int = 10_000
    min_chain_weight: int = 0
    chain_drop_ratio: float = 0.5
    max_score_drop: int = 100
    """A chain is split where its score drops by more than this."""
    repeat_copies: int = 2
    """Number of evenly spaced occurrences sampled from a repetitive seed, in addition to those near an anchor."""
    anchor_reach: int = 1000
    """Keep every occurrence of a repetitive seed that places its read within this distance of its mate's unique match."""
    max_alt_alternatives: int = 200
    alternative_ratio: float = 0.8
    scored_alternatives: bool = False
    """List alternatives with their scores in XB instead of XA."""
    tag_contig_annotation: bool = False

    def __post_init__(self):
        super().__post_init__()
        _require(
            MIN_SEED_LEN <= self.seed_len <= MAX_SEED_LEN,
            f"seed_len must be {MIN_SEED_LEN} to {MAX_SEED_LEN}",
        )
        _require(self.min_score > 0, "min_score must be positive")
        _require(
            self.repeat_copies > 1,
            "repeat_copies must be at least 2, or a repeat would look unique",
        )

    def scaled(self, match: int) -> "SeededOptions":
        """Return a copy with every score and penalty multiplied by `match`."""
        scoring = Scoring(
            *(getattr(self.scoring, field.name) * match for field in fields(Scoring))
        )
        names = [
            "min_score",
            "clip_5prime",
            "clip_3prime",
            "unpaired_penalty",
            "max_score_drop",
        ]
        return replace(
            self,
            scoring=scoring,
            **{name: getattr(self, name) * match for name in names},
        )


@dataclass(frozen=True)
class LocalOptions(SeededOptions):
    """Plain local alignment of long, accurate reads, with no clipping penalty and mapping qualities up to 250."""

    scoring: Scoring = Scoring.of(3, 5, 2)
    clip_5prime: int = 0
    clip_3prime: int = 0
    band_margin: int = 27
    alt_aware: bool = False
    max_alternatives: int = 0
    max_insert: int = 19_999
    min_model_pairs: int = 8
    cap_split_quality: bool = False
    soft_clip_splits: bool = True
    length_coefficient: float = 5.5


@dataclass(frozen=True)
class BoundedOptions(MappingOptions):
    """End-to-end alignment of very short reads with a bounded number of differences and at most one gap.

    `scoring` and the clip penalties apply only to mate rescue. The
    penalties are high enough that a rescued mate is also aligned end to end.
    """

    miss_rate: float = 0.04
    """Fraction of reads allowed to exceed the difference limit; determines the limit for each read length."""
    max_differences: int | None = None
    """A fixed limit that overrides the length-based one."""
    head_len: int = 32
    head_differences: int = 2
    """Maximum number of differences within the first `head_len` bases."""
    allow_gap: bool = True
    gap_margin: int = 5
    mismatch: int = 3
    gap_open: int = 11
    gap_extend: int = 4
    clip_5prime: int = 1000
    clip_3prime: int = 1000
    alt_aware: bool = False
    max_alternatives: int = 3
    max_discordant_alternatives: int = 10
    max_insert: int = 99_999
    min_model_pairs: int = 20
    unpaired_penalty: int = 30
    fallback_insert: int = 500
    rescue_quality: int = 17

    def __post_init__(self):
        super().__post_init__()
        _require(0 < self.miss_rate < 1, "miss_rate must lie between 0 and 1")
        _require(
            self.head_len >= 5 * (self.head_differences + 2),
            "head_len is too short for head_differences",
        )
        _require(self.gap_margin > 0, "gap_margin must be positive")

    @property
    def telling_hits(self) -> int:
        """Number of hits to keep: the primary, the alternatives its record can list, and one more to detect overflow."""
        return max(self.max_alternatives, self.max_discordant_alternatives) + 2

    @property
    def listed_places(self) -> float:
        """Maximum loci enumerated per read. Above this, loci are counted and only sampled or pairable ones are located."""
        return inf if self.all_hits else self.telling_hits


_ERROR_RICH = SeededOptions(
    scoring=Scoring.of(1, 1, 1),
    clip_5prime=0,
    clip_3prime=0,
    piecewise=True,
    band_margin=40,
)

PRESETS = {
    "short": SeededOptions(),
    "legacy": BoundedOptions(),
    "long": LocalOptions(),
    "noisy": replace(_ERROR_RICH, seed_len=17, min_chain_weight=40),
    "pore": replace(_ERROR_RICH, seed_len=14, min_chain_weight=20),
    "assembly": SeededOptions(scoring=Scoring.of(9, 16, 1), piecewise=True),
}


def preset(name: str, **overrides) -> MappingOptions:
    """Return the preset algorithm options for a read type, with any overrides applied."""
    _require(
        name in PRESETS, f"unknown preset {name!r}; choose from {', '.join(PRESETS)}"
    )
    options = _replace_options(PRESETS[name], overrides)
    _require(
        "max_score_drop" not in overrides or options.piecewise,
        "max_score_drop needs piecewise alignment",
    )
    return options
