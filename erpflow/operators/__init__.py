"""DataFrame-to-DataFrame operators.

Generic building blocks (``ranking``, ``graph``, ``sizing``) and the domain
computations built from them (``inventory``, ``finance``, ``cdc``,
``reconcile``, ``audit``, ``lineage``). None of them reads or writes storage.
"""
