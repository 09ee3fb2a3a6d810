"""Relational building blocks: filters, orientation, peer sets, busiest hosts,
watch-request joins, range joins, graph traversals and audits."""
