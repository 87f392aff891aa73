"""Marketing attribution analytics on Spark.

From web sessions, CRM leads and ad-platform spend, credit each visitor's
leads to their last paid click and build the campaign and dashboard reports
as DataFrame transforms.
"""
