"""Relational building blocks for entity and event tables.

Every operator is skew-aware: a single entity (a city-wide sweep case, say) may own a large share
of all events, so no operator sends one entity's whole history through one task. Per-entity
first/latest picks are partial aggregates, the strict previous event is a two-level prefix scan,
and joins back to the events use keys that spread a hot entity's rows.
"""
