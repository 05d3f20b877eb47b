"""Check the HTML regexes against a real HTML parser on every page of the sample and messy data."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections.abc import Iterator
from contextlib import suppress
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import pytest

from moodtape.sources import feeds
from moodtape.sources.responses import valid_records
from moodtape.sources.tables import read_table
from tests.compare import rows, run_sql


class HtmlTreeParser(HTMLParser):
    def __init__(self, page: str):
        super().__init__()
        self.root = Element("page")
        self.open = [self.root]
        self.feed(page)

    def handle_starttag(self, tag, attributes):
        self.open.append(SubElement(self.open[-1], tag, dict(attributes)))

    def handle_data(self, text):
        SubElement(self.open[-1], "text").text = text

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while (element := self.open.pop()).tag != tag:
                continue
            element.set("closed", "yes")


def get_element_text(element: Element) -> str:
    return "".join(element.itertext()).strip()


def first(root: Element, tag: str, css_class: str) -> Element:
    matches = (
        node for node in root.iter(tag) if css_class in node.get("class", "").split()
    )
    return next((node for node in matches if node.get("closed")), Element("absent"))


def texts(feed: str, root: Element) -> Iterator[tuple[str | None, str]]:
    """Yield the raw date and value text of each record. The date is None for spot feeds."""
    if feed == "fx_table":
        for row in first(root, "table", feeds.RATE_TABLE_CLASS).iter("tr"):
            if cells := [get_element_text(cell) for cell in row.iter("td")]:
                yield cells[0], [*cells, ""][1]
    elif feed == "gold_spot":
        price = get_element_text(first(root, "p", feeds.GOLD_PRICE_CLASS))
        yield None, [*re.findall("[0-9,.]+", price), ""][0]
    else:
        for row in root.iter("tr"):
            for index, cell in enumerate(row):
                if cell.tag == "th" and feeds.SPOT_RATE_HEADING in get_element_text(
                    cell
                ):
                    value_cells = [
                        td for td in row[index:] if td.tag == "td" and td.get("closed")
                    ]
                    yield None, (
                        get_element_text(value_cells[0]).replace(
                            feeds.CURRENCY_SIGN, ""
                        )
                        if value_cells
                        else ""
                    )
                    return


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
@pytest.mark.parametrize("feed", ["fx_table", "fx_spot", "gold_spot"])
def test_regex_extraction_matches_html_parser(spark, request, tables, feed):
    data_dir = request.getfixturevalue(tables)
    pages_sql = f"""
        SELECT payload_id, fetched_at::DATE, body FROM raw_payloads
        WHERE feed = '{feed}' AND http_status = 200 AND body IS NOT NULL"""
    expected = []
    for payload_id, fetched_on, page in rows(run_sql(data_dir, pages_sql)):
        for position, (date_text, value_text) in enumerate(
            texts(feed, HtmlTreeParser(page).root), start=1
        ):
            with suppress(ValueError):
                value = float(value_text.replace(",", ""))
                date = (
                    fetched_on
                    if date_text is None
                    else dt.date(*map(int, date_text.split(".")))
                )
                if math.isfinite(value):
                    expected.append((payload_id, position, date, value))

    records = valid_records(read_table(spark, data_dir, "raw_payloads"), [feed])
    assert (
        expected
        and rows(records.select("payload_id", "position", "date", "value")) == expected
    )
