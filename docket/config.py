"""Settings of the label-noise model and the value checks.

The matcher scores an observed form label against a requested field name with
three independent Poisson counts: extra characters (insertions), missing
characters (deletions) and changed characters (replacements).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Shipped Poisson rates of the matcher (insertions, deletions, replacements per
# label) and its two refusal thresholds (likelihood of the best row, posterior
# of the best row within its document).
DEFAULT_INS_RATE = 0.81489784
DEFAULT_DEL_RATE = 0.63088535
DEFAULT_REP_RATE = 0.60458837
DEFAULT_LIKELIHOOD_THRESHOLD = 0.1
DEFAULT_POSTERIOR_THRESHOLD = 0.7

# Length of "Total Weight": the fitted per-character rates are scaled by it to
# give per-label matcher rates.
RATE_SCALE_LENGTH = 12

# Extreme-value check: a value fails when fewer than this share of the history
# lies on either side of it (ties count on both sides).
EXTREME_VALUE_ALPHA = "0.05"

# Digits expected after the decimal point of a weight in kilograms.
DECIMAL_PLACES = 3

# Extractors that exist (see docket.operators.extractors), and names a request may not use for a field because the
# result record uses them as keys of its own.
KNOWN_EXTRACTORS = ("totalWeight",)
RESERVED_FIELD_NAMES = ("extractedfields", "image_url")

# Image formats intake accepts; the extension is compared exactly.
ACCEPTED_EXTENSIONS = ("png", "jpeg", "jpg")


@dataclass(frozen=True)
class NoiseModel:
    """Per-label Poisson rates and the two gate thresholds of the matcher."""

    ins_rate: float = DEFAULT_INS_RATE
    del_rate: float = DEFAULT_DEL_RATE
    rep_rate: float = DEFAULT_REP_RATE
    likelihood_threshold: float = DEFAULT_LIKELIHOOD_THRESHOLD
    posterior_threshold: float = DEFAULT_POSTERIOR_THRESHOLD
    # When true, each field's rates are scaled by its name's length over
    # RATE_SCALE_LENGTH, so longer names expect more noise. Off by default:
    # the same rates serve every field. With scaling, an exact match of a
    # long name can fall below the likelihood threshold, so thresholds then
    # need choosing per request.
    scale_by_length: bool = False

    def with_rates(self, ins_rate: float, del_rate: float, rep_rate: float) -> "NoiseModel":
        return replace(self, ins_rate=ins_rate, del_rate=del_rate, rep_rate=rep_rate)

    def per_character(self, length: int = RATE_SCALE_LENGTH) -> tuple[float, float, float]:
        """Rates per observed character, the unit the calibration fits."""
        return (self.ins_rate / length, self.del_rate / length, self.rep_rate / length)


DEFAULT_MODEL = NoiseModel()
