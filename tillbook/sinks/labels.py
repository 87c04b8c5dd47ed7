"""Column headers for each report, as used by the retail network's staff."""

# Written in place of nulls in text exports.
NULL_PLACEHOLDER = "BRAK"

REGISTRY = {
    "shop_id": "ID Sklepu",
    "shop_name": "Nazwa Sklepu",
    "company": "Nazwa Spółki",
    "shop_format": "Format sklepu",
    "sales_area": "Powierzchnia Sali",
    "total_area": "Powierzchnia Ogółem",
    "tills": "Ilość Kas",
    "joined_on": "Data wstąpienia",
    "left_on": "Data wystąpienia",
    "employees": "Liczba Pracowników",
    "apprentices": "Liczba Uczniów",
    "stock_software": "Program Magazynowy",
    "promo_standard": "Standard promocji",
}

SALES_LINES = {
    "company": "Nazwa Spółki",
    "shop_id": "ID sklepu",
    "ean": "Kod EAN",
    "quantity": "Sprzedana ilość",
    "vat_rate": "Stawka VAT",
    "unit_cost": "Cena sprzedaży zakup netto",
    "unit_gross": "Cena sprzedaży brutto",
    "unit_net": "Cena sprzedaży netto",
    "sale_date": "Data",
    "cost_total": "Sprzedaż całkowita w cenie zakupu",
    "net_total": "Sprzedaż całkowita netto",
    "gross_total": "Sprzedaż całkowita brutto",
    "margin_pct": "Marża",
    "status": "Status",
}

TURNOVER = {
    "company": "Nazwa Spółki",
    "shop_id": "ID sklepu",
    "sale_date": "Data",
    "cost_total": "Sprzedaż w cenie zakupu",
    "gross_total": "Sprzedaż brutto całkowita",
    "net_total": "Sprzedaż netto całkowita",
}

COMPANY_TURNOVER = {
    "company": "Nazwa Spółki",
    "shop_id": "ID Sklepu",
    "sale_date": "Data sprzedaży",
    "cost_total": "Wartość sprzedaży w cenie zakupu",
    "gross_total": "Wartość sprzedaży brutto",
    "net_total": "Wartość sprzedaży netto",
}

RANKINGS = {
    "company": "Nazwa Spółki",
    "shop_id": "ID sklepu",
    "net_total": "Sprzedaż netto",
    "side": "Lista",
    "rank": "Miejsce",
    "is_extreme": "Wynik skrajny",
}

PROMO_COVERAGE = {
    "promo_type": "Typ promocji",
    "promo_name": "Nazwa promocji",
    "valid_from": "Data od",
    "valid_to": "Data do",
    "company": "Spółka",
    "promo_ean": "EAN produktu",
    "shelf_gross": "Cena brutto - półka",
    "item_status": "Status towaru",
    "shop_id": "ID Sklepu",
    "unit_gross": "Cena sprzedaży brutto na sklepie",
    "sale_date": "Data sprzedaży na sklepie",
    "sold": "Sprzedano",
}

EXPANSION = {
    "company": "Nazwa Spółki",
    "year": "Rok",
    "joined": "Wstąpienie sklepu",
    "departed": "Wystąpienie sklepu",
}

ACTIVE_COUNTS = {
    "company": "Nazwa Spółki",
    "active_shops": "Ilość aktywnych sklepów",
    "position": "Pozycja",
}

FORMAT_MIX = {
    "company": "Nazwa Spółki",
    "shop_format": "Format sklepu",
    "shops": "Liczba sklepów",
    "share_pct": "Udział %",
    "label": "Etykieta",
    "position": "Pozycja",
}
