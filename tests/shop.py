"""A four-order shop built for the tests (all values made up), as raw all-string tables."""

from feira.sources.tables import DECLARED_COLUMNS


def shop_tables(spark):
    def t(name, rows):
        cols = DECLARED_COLUMNS[name]
        full = [tuple(list(r) + [None] * (len(cols) - len(r))) for r in rows]
        return spark.createDataFrame(full, ", ".join(f"{c} string" for c in cols))

    headers = t("order_headers", [
        ("o1", "c1", "delivered", "2018-01-01 23:00:00", None, None, "2018-01-05 01:00:00", "2018-01-04 00:00:00"),
        ("o2", "c2", "delivered", "2018-01-10 10:00:00", None, None, "2018-01-12 12:00:00", "2018-01-20 00:00:00"),
        ("o3", "c3", " delivered\t", "2018-02-01 16:00:00", None, None, None, "2018-02-15 00:00:00"),
        ("o4", "c4", "canceled", "2018-02-03 09:00:00", None, None, None, "2018-02-20 00:00:00"),
        ("o4", "c4", "canceled", "2018-02-03 09:00:00", None, None, None, "2018-02-20 00:00:00"),  # exact repeat
        ("o5", "c5", "delivered", "2018-13-01 10:00:00", None, None, None, "2018-02-20 00:00:00"),  # month 13
    ])
    customers = t("customers", [
        ("c1", "u1", "01000", "sp", "SP"), ("c2", "u2", "01000", "sp", "SP"),
        ("c3", "u1", "20000", "rj", "RJ"), ("c4", "u3", "20000", "rj", "RJ"), ("c5", "u4", "20000", "rj", "RJ"),
    ])
    items = t("order_items", [
        ("o1", "1", "p1", "s1", "2018-01-02 00:00:00", "90.00", "10.00"),
        ("o1", "2", "p2", "s1", "2018-01-02 00:00:00", "45.00", "5.00"),
        ("o1", "3", "p2", "s1", "2018-01-02 00:00:00", "45.00", "5.00"),
        ("o2", "1", "p1", "s1", "2018-01-11 00:00:00", "90.00", "10.00"),
        ("o3", "1", "p3", "s1", "2018-02-02 00:00:00", "20.00", "5.00"),
        ("o4", "1", "p4", "s1", "2018-02-04 00:00:00", "10.00", "0.00"),
        ("o9", "1", "p1", "s1", "2018-02-04 00:00:00", "89,90", "0.00"),  # decimal comma, unknown order
    ])
    products = t("products", [
        ("p1", "beleza_saude", None, None, None, "100"), ("p2", "sem_traducao", None, None, None, "x"),
        ("p3", None), ("p4", "beleza_saude ", None, None, None, "0"),
    ])
    translation = t("category_translation", [("beleza_saude", "health_beauty"), ("moveis\r", "furniture")])
    payments = t("order_payments", [
        ("o1", "1", "credit_card", "10", "150.00"), ("o1", "2", "voucher", "9", "50.00"),
        ("o2", "1", "boleto", "1", "100.00"), ("o3", "1", "credit_card", "2", "25.00"),
        ("o4", "1", "not_defined", "1", "0.00"),
    ])
    reviews = t("order_reviews", [
        ("r1", "o1", "2", None, "Produto ruim, nao gostei"),
        ("r2", "o2", "5", None, "Ótimo produto!"),
        ("r3", "o2", "4", None, "chegou ontem"),
        ("r4", "o3", "5", None, None),
    ])
    return {
        "order_headers": headers, "customers": customers, "order_items": items, "products": products,
        "category_translation": translation, "order_payments": payments, "order_reviews": reviews,
    }
