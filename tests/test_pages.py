"""HTML pages: the forgiving DOM, card and fact extraction, and a render-then-parse round trip."""

import random

from pyspark.sql import functions as F
from flatlens.sources import html_dom, pages as PG

ORIGIN = "https://dom.example"


def test_dom_handles_broken_markup():
    html = ("<dl class='offer__parameters'><dt>Год постройки<dd>2019<dt>Тип дома<dd>Монолитный</dl>"
            "<script>var x = \"<div class='offer__info-item'>\";</script><p>a<p>b &amp; c<br>d")
    doc = html_dom.parse(html)
    pairs = html_dom.detail_pairs(doc)
    assert [(p["label"], p["value"]) for p in pairs] == [("год постройки", "2019"), ("тип дома", "Монолитный")]
    assert [p.text() for p in doc.find_all("p")] == ["a", "b & cd"]


def test_cards_need_title_and_price():
    html = ("<div class='a-card featured' data-id='1'><a class='a-card__title' href='/a/show/1'>T</a>"
            "<div class='a-card__price'>1&nbsp;000</div></div>"
            "<div class='a-card' data-id='2'><a class='a-card__title'>No price</a></div>"
            "<div class='a-card'><a class='a-card__title'>Advert</a><div class='a-card__price'>5</div></div>"
            "<div class='a-card' data-id='3'><a class='a-card__title'>X</a><div class='a-card__price'>2</div></div>")
    doc = html_dom.parse(html)
    cards = html_dom.listing_cards(doc, ORIGIN)
    assert [(c["listing_id"], c["card_no"], c["listing_url"]) for c in cards] == [
        ("1", 1, ORIGIN + "/a/show/1"), ("3", 2, ORIGIN)]
    assert cards[0]["price_text"] == "1\xa0000"
    assert html_dom.card_ids(doc) == ["1", "2", "3"]


def render_card(i, row):
    title, price, subtitle, desc, href = row
    parts = [f'<div class="a-card x" data-id="{i}">']
    a_href = f' href="{href}"' if href is not None else ""
    parts.append(f'<div class="a-card__header"><a class="a-card__title"{a_href}>{title}</a></div>')
    parts.append(f'<div class="a-card__price">{price.replace(" ", "&nbsp;")} <span>〒</span></div>')
    parts.append(f'<div class="a-card__subtitle">\n  {subtitle}\n</div>')
    if desc is not None:
        parts.append(f'<div class="a-card__text-preview">{desc}</div>')
    parts.append("</div>")
    return "".join(parts)


def test_rendered_pages_round_trip(spark):
    rnd = random.Random(7)
    expected, pages = [], []
    for page_id in range(1, 6):
        cards = []
        for card_no in range(1, rnd.randint(0, 6) + 1):
            lid = page_id * 100 + card_no
            title = f"{rnd.randint(1, 5)}-комнатная квартира · {rnd.randint(20, 150)},5 м² · 3/9 этаж"
            price = f"{rnd.randint(10, 90)} 000 000"
            desc = None if card_no % 3 == 0 else "жил. комплекс Тест, монолитный дом " + "слово " * rnd.randint(10, 80)
            href = None if card_no % 4 == 0 else f"/a/show/{lid}"
            cards.append(render_card(lid, (title, price, "Район, ул. Тест, 1", desc, href)))
            d = desc.strip() if desc else None
            expected.append((page_id, card_no, str(lid), title, price.replace(" ", "\xa0") + "〒",
                             "Район, ул. Тест, 1", d, d[:300] if d else None,
                             ORIGIN + href if href else ORIGIN))
        pages.append((page_id, "<html><body><script>x='<div class=\"a-card\" data-id=\"9\">'</script>"
                      + "".join(cards) + "<p>конец</body></html>"))
    df = spark.createDataFrame(pages, "page_id long, html string")
    got = sorted(tuple(r) for r in PG.extract_cards(df, ORIGIN).collect())
    assert got == sorted(expected)


def test_unknown_declaration_between_cards_loses_nothing():
    # A made-up broken page: browsers read the declaration as a comment.
    card = '<div class="a-card" data-id="{0}"><a class="a-card__title" href="/{0}">t</a><div class="a-card__price">{0}</div></div>'
    page = card.format(1) + "<![foo bar]>" + card.format(2) + "<![if x]><!weird>" + card.format(3)
    assert html_dom.card_ids(html_dom.parse(page)) == ["1", "2", "3"]
    assert len(html_dom.listing_cards(html_dom.parse(page), "")) == 3
