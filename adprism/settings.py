"""Advertiser-specific keywords and thresholds, used as default arguments by the operators."""

import datetime
from dataclasses import dataclass


@dataclass(frozen=True)
class ExposureThreshold:
    """Minimum impressions and spend (both inclusive) for an ad's or a copy's rates to be considered reliable."""

    impressions: int = 3000
    spend: float = 1000.0


EXPOSURE_THRESHOLD = ExposureThreshold()

# Exclusive lower bound on an ad's lifetime spend for each tier.
SPEND_TIERS = {
    "<500": -1,
    "500-2k": 500,
    "2k-10k": 2000,
    "10k-50k": 10000,
    "50k+": 50000,
}

# Keywords in the ad naming convention. If a name contains several, the first one listed takes precedence.
LANGUAGES = (
    "english",
    "hindi",
    "tamil",
    "telugu",
    "kannada",
    "marathi",
    "bengali",
    "gujarati",
    "punjabi",
    "malayalam",
    "hinglish",
)
FORMATS = ("video", "image", "static", "carousel", "reel", "ugc")

# Customer needs and the regexes that detect them in ad and campaign names. The first match wins.
THEMES = {
    "enemies_court": "baglamukhi|shatru|enem|court|victory",
    "wealth_property": "varahi|matrika|laxmi|lakshmi|wealth|property|land",
    "protection_blackmagic": "bhairav|kaal|black ?magic|kala ?jadu|protection",
    "children": "santan|putra|kameshti",
    "career_luck": "rahu|shani|navgrah|mahadasha|career",
    "health": "mrityunjaya|health|rog|arogya|dhanvantari",
    "marriage": "vivah|marriage|mangal ?dosh|katyayani|kundli ?match",
    "ancestors_peace": "pitru|shradh|narayan ?bali|tarpan",
    "generic_devotion": "rudrabhishek|jaap|abhishek|shaktipeeth|chadhawa|chadawa",
}

# Code points counted in copy text, each written as a regex character class without the brackets.
EMOJI_RANGES = r"\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}"
BULLET_CHARS = "✅☑✔•📿🕉"
DEVANAGARI_RANGE = r"\x{0900}-\x{097F}"

# A copy is classified as Hindi script above this share of Devanagari, and as long above this character count.
HINDI_SCRIPT_SHARE = 0.3
LONG_COPY_CHARS = 700

# Lowercase regexes for persuasion cues, used to profile what a segment responds to.
# The possessive quantifiers prevent excessive backtracking on long runs of digits.
PROFILE_CUES = {
    "urgency": r"limited|last chance|don.t miss|today|tonight|hurry|only \d|rare|अंतिम|आज|सिर्फ",
    "social_proof": r"devotees|families|celebrit|vip|builders|हज़ार|लाख|\d{2,}+[,\d]*+\s*(log|people)",
    "price_mention": r"₹|rs\.?\s?\d|/-",
    "fear_frame": "black magic|negative energ|shatru|enem|dosh|kaal|संकट|शत्रु|काला जादू|भय|dushman",
    "benefit_frame": "blessing|prosperit|wealth|success|growth|समृद्धि|सफलता|धन|विजय|victory",
}

# The profile cues extended with a few more keywords, used to score new drafts.
SCORING_CUES = {
    "urgency": PROFILE_CUES["urgency"] + "|jaldi",
    "social_proof": PROFILE_CUES["social_proof"] + r"|\d{2,}+[,\d]*+\s*devotee",
    "price_mention": PROFILE_CUES["price_mention"],
    "fear_frame": PROFILE_CUES["fear_frame"] + "|obstacle|blockage",
    "benefit_frame": PROFILE_CUES["benefit_frame"] + "|peace|shanti",
}

# Persuasion cues used as binary features in the ranking model.
MODEL_CUES = {
    "has_urgency": PROFILE_CUES["urgency"],
    "has_social_proof": r"devotees|families|celebrit|vip|builders|\d{2,}+[,\d]*+ (log|people)|हज़ार|लाख",
    "has_price": PROFILE_CUES["price_mention"],
    "has_book_now": "book now",
    "mentions_name_gotra": "name|gotra|नाम|गोत्र",
}

# Values found in order tracking tags and their canonical forms.
SOCIAL_PLATFORMS = {
    "fb": "facebook",
    "facebook": "facebook",
    "ig": "instagram",
    "instagram": "instagram",
}
ORDER_TYPE_ALIASES = {"chadawa": "chadhawa"}
PLACEMENTS = ("reels", "feed", "stories")

# Maps legacy offering type spellings in the ad history to the current ones.
AD_TYPE_ALIASES = {"puja": "pooja", "chadhawa": "chadhaava"}

# Offering type for drafts that do not specify one.
DEFAULT_OFFERING = "pooja"

# Minimum gap, relative to the larger value, for two results to count as clearly different.
CLEAR_GAP = 0.2

# Minimum score margin over the next-ranked draft for each verdict, in points.
VERDICT_MARGINS = {"clear": 8, "lean": 3}
NO_VERDICT = "too close to call"

# Buyers acquired in this quarter or later count as recent.
RECENT_QUARTER = "2026Q1"

# Refitted segments are compared with a baseline trained on orders before this date.
REFIT_DAY = datetime.date(2026, 1, 1)

# Lookback window, in days, for estimating a launch's cost and conversion priors from its offering's history.
PRIOR_DAYS = 28

TOPIC_COUNT = 8
