"""folioscope: Spark jobs for a car workshop's service-order ledger.

The ledger holds one line per entry on a service order (``folio``): a part
sold, a part bought, labor charged, or something else.  The library loads
worksheet exports into a raw all-text layer, types it into a core layer,
summarises every order's revenue, cost, labor payout, profit, margin and
parts reconciliation into a mart layer, and renders that summary as a text
report.  Around that core it offers quality checks, reports, approximate
sketches, graph and basket analyses and streaming variants, all written as
DataFrame / Spark SQL plans so Catalyst and AQE choose the physical strategy.
"""

__version__ = "0.1.0"
