"""carelens: Spark jobs for healthcare billing and enrollment extracts.

Profile and clean raw services and enrollment extracts, reduce enrollment to
one row per provider, join it to billed services with audits that catch lost
or multiplied rows, and rank spending and volume by specialty, procedure,
state, provider type, provider and place of service.
"""

__version__ = "0.1.5"
