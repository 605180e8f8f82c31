"""Shop orders: revenue, prices, their changelogs, and order tables and views."""
