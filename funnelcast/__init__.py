"""Marketing funnel and attribution analytics on Spark.

The package turns six raw feeds (app events, installs, tracker clicks, web sessions, ad spend and
CRM orders) plus a venue-category lookup into a daily funnel report and the audits around it.

* ``funnelcast.sources``: declared schemas and typed reading of the feeds.
* ``funnelcast.functions``: column expressions (rule tables, payload fields, day predicates).
* ``funnelcast.operators``: DataFrame-to-DataFrame steps of the report and its audits.
* ``funnelcast.plans``: runnable jobs taking a session and a data folder.
* ``funnelcast.streaming``: the same facts kept up to date from streams.
"""

from .config import DEFAULT_CONFIG, FunnelConfig

__all__ = ["DEFAULT_CONFIG", "FunnelConfig"]
