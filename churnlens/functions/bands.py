"""Decision bands applied to a churn probability, and the rule-based score.

All bands compare doubles, with the band edge belonging to the higher band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probability above which a customer is predicted to churn (strict).
CHURN_CUTOFF = 0.5
# Probability from which a customer counts as high risk in batch summaries.
HIGH_RISK_CUTOFF = 0.6

# Retention actions per tier, verbatim and in the order they are presented.
RECOMMENDATIONS = {
    "immediate": [
        "Immediate intervention required - assign dedicated retention specialist",
        "Offer personalized retention package with significant incentives",
        "Schedule executive callback within 24 hours",
        "Waive upcoming monthly fees or provide bill credits",
    ],
    "proactive": [
        "Proactive outreach via preferred contact channel",
        "Offer targeted data/calling bundle promotions",
        "Provide loyalty rewards or bonus data allocation",
        "Analyze recent service issues and resolve proactively",
    ],
    "campaign": [
        "Include in next retention campaign cycle",
        "Monitor usage patterns closely for next 30 days",
        "Send personalized offers based on usage history",
        "Consider upgrade incentives to increase engagement",
    ],
    "standard": [
        "Continue standard engagement practices",
        "Include in regular promotional communications",
        "Monitor for any significant usage decline",
        "Maintain service quality standards",
    ],
}


def _c(p) -> Column:
    return F.col(p) if isinstance(p, str) else p


def prediction(p) -> Column:
    p = _c(p)
    return F.when(p.isNull(), None).when(p > CHURN_CUTOFF, "Churn").otherwise("No Churn")


def risk_level(p) -> Column:
    p = _c(p)
    return (F.when(p.isNull(), None)
            .when(p >= 0.8, "Very High")
            .when(p >= 0.6, "High")
            .when(p >= 0.4, "Medium")
            .when(p >= 0.2, "Low")
            .otherwise("Very Low"))


def confidence(p) -> Column:
    """Band of abs(p - 0.5) in double arithmetic (p = 0.7 falls in 'Low')."""
    p = _c(p)
    d = F.abs(p - F.lit(0.5))
    return (F.when(p.isNull(), None)
            .when(d >= 0.4, "Very High")
            .when(d >= 0.3, "High")
            .when(d >= 0.2, "Medium")
            .otherwise("Low"))


def recommendation_tier(p) -> Column:
    p = _c(p)
    return (F.when(p.isNull(), None)
            .when(p >= 0.8, "immediate")
            .when(p >= 0.6, "proactive")
            .when(p >= 0.4, "campaign")
            .otherwise("standard"))


def recommendations(p) -> Column:
    """The four retention actions of the probability's tier, as array<string>."""
    tier = recommendation_tier(p)
    expr = F.when(tier.isNull(), F.lit(None).cast("array<string>"))
    for name, texts in RECOMMENDATIONS.items():
        expr = expr.when(tier == name, F.array(*[F.lit(t) for t in texts]))
    return expr


def rule_risk_score(c6, c7, c8, data8, recharge8, days) -> Column:
    """Model-free risk points: call decline, low usage, low top-up, long since
    last top-up; missing values count as 0, total capped at 100."""
    z = [F.coalesce(_c(x).cast("double"), F.lit(0.0)) for x in (c6, c7, c8, data8, recharge8, days)]
    c6, c7, c8, data8, recharge8, days = z
    pts = (F.when(c8 < 0.5 * c7, 30).otherwise(0)
           + F.when(c7 < 0.5 * c6, 25).otherwise(0)
           + F.when(c8 < 20, 25).otherwise(0)
           + F.when(data8 < 100, 15).otherwise(0)
           + F.when(recharge8 < 200, 15).otherwise(0)
           + F.when(days > 20, 20).otherwise(0))
    return F.least(pts, F.lit(100)).cast("int")


def rule_risk_tier(score) -> Column:
    s = _c(score)
    return F.when(s > 60, "high").when(s > 30, "moderate").otherwise("low")
