"""panelkit: Spark-native operators for panel data (entities observed over time).

The library turns landed indicator payloads into long and wide panels, cleans and
profiles them, derives time-series features, selects and scales them, cuts
sliding windows and fits pooled one-step forecasters. Every operator is a
DataFrame-to-DataFrame function or a fitted model, so Catalyst plans the work
and the same code runs on a laptop or a cluster.
"""

from panelkit.spec import MEASURES, PANEL_SCHEMA, RATES_SCHEMA, PanelSpec

__all__ = ["MEASURES", "PANEL_SCHEMA", "RATES_SCHEMA", "PanelSpec"]
