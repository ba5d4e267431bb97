"""vitrine: Spark jobs for unattended-shop analytics and ledger processing.

Every job reads the shop database snapshot (sites, residents, catalog, stock,
orders, ledger, invoices, notifications, unlock queue), the payment
provider's export and the raw HTTP request log, and answers for all sites and
residents at once with DataFrame plans.
"""

from vitrine.sources.tables import Shop, TABLE_SCHEMAS

__all__ = ["Shop", "TABLE_SCHEMAS"]
