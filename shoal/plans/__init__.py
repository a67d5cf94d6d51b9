"""Complete jobs over named tables; each public job is a function of ``(spark, root)``.

``seasonal`` (case-report rankings), ``case_mart`` (location dimension and case facts),
``locations`` (resolution and repointing), ``census`` and ``profile_mart`` (census lines and
classified profile tables), ``reports`` and ``report_views`` (allocation reports, live views),
``app_store``, ``app_documents`` and ``app_catalog`` (relational queries, changes, documents,
catalog), ``product_docs`` (schemaless documents), ``graph`` (property-graph patterns) and
``pipeline`` (stored end-to-end runs with checks).
"""
