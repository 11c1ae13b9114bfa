"""tillroll: retail-sales analytics jobs written on Spark's DataFrame API.

The package turns an online shop's raw tables (users, products, store_orders,
order_items, a flat transactions export and the daily_sales_summary report
table) into daily and monthly sales reports, data-quality checks, integrity
audits, keyed upserts, exports and streaming reports.

Layout:

* ``sources``   - table readers with declared schemas, file and JDBC I/O,
                  the shared work folder and atomic table publishing.
* ``functions`` - reusable column expressions (report day, month, draws).
* ``operators`` - reusable DataFrame operators (skew-safe lookup join,
                  distributed row numbering, upserts, quality checks, ...).
* ``plans``     - the report and audit jobs, one function per job.
* ``streaming`` - Structured Streaming versions of the reports.
"""

__version__ = "0.1.0"
