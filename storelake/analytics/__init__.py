"""Reports on sales, stores, customers and devices.

Functions that take ``facts`` expect the output of ``storelake.plans.facts.prepare_kpi_input``.
Functions that take ``sales`` or ``readings`` expect the raw landed feeds.
"""
