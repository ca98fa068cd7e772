"""shopstream: Spark jobs over an online shop's event topics.

Click routing and dead-lettering, changelog tables, cart pricing and totals,
order-to-cart matching as of order time, gap sessions for click fraud and
high-value customers, audits of the topics, sketches and models, as batch
DataFrame functions and Structured Streaming jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
