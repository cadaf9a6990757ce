"""Expected job outputs, computed row by row in plain Python.

Covers the jobs that cannot be expressed in SQL: HTML, XLSX and CSV parsing, and graph traversal.
Each method is named after its job and may return more columns than the job does.
"""

import re
import zipfile
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import cache
from itertools import count
from urllib.parse import urljoin

import pyarrow.parquet as pq
from pandas._libs.parsers import STR_NA_VALUES

from mainstreet.plans import load_sql_statements
from tests.helpers import run_sql
from tests.plain_readers import (
    Document,
    find_children,
    parse_csv_records,
    filter_elements,
    shown_text,
    read_workbook_cells,
)

SITE_ROOT = "https://directory.example.com/"
REPORT_STATES = ("ca", "nj", "ny", "tx")
HEADERS = (
    "industry,business name,address,external link,phone number,additional_info,emails,"
    "business hours"
).split(",")
CSS_CLASSES = {
    "business_name": "business-name",
    "address": "address",
    "external_link": "external-links-container",
    "phone_number": "phone-trigger",
    "business_hours": "business-hours",
}


def extract_emails(text):
    return re.findall(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}", text or "")


def host(url):
    match = re.search("://([^/?#]*)", url)
    return match and match[1].lower().removeprefix("www.") or None


def extract_zip(address):
    match = re.search("[0-9]{5}(-[0-9]{4})?$", address)
    return match and match[0]


def is_usable(row):
    has_name_or_phone = (
        row["business_name"] is not None or row["phone_number"] is not None
    )
    return has_name_or_phone and row["address"] is not None


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys) if keys[1:] else row[keys[0]]].append(
            row
        )
    return groups


def sort_by_harvest_order(listings):
    return sorted(listings, key=lambda row: (row["harvested_at"], row["listing_id"]))


def current(fetches):
    sorted_fetches = sorted(
        fetches, key=lambda row: (row["fetched_at"], row["fetch_id"])
    )
    return {row["url"]: row for row in sorted_fetches if row["html"] is not None}


class Page:
    def __init__(self, fetch):
        self.base = fetch["final_url"] or fetch["url"]
        document = Document(fetch["html"])
        self.all = list(document.root.iter())
        self.body = document.body_text()
        self.emails = extract_emails(self.body)

    def anchors(self, elements):
        anchors = (
            element
            for element in filter_elements(elements, "a")
            if "href" in element.attrib
        )
        return [
            (anchor, urljoin(self.base, anchor.get("href").strip()))
            for anchor in anchors
        ]

    def contact(self):
        for anchor, link in self.anchors(self.all):
            if any(
                word in anchor.get("href") for word in ("contact", "Contact", "CONTACT")
            ):
                return anchor.get("href").strip(), link
        return None, None

    def details(self):
        blocks = filter_elements(self.all, "div", "business-details")
        items = [child for block in blocks for child in block if child.tag != "#text"]
        return [(item.get("class", ""), shown_text(item)) for item in items]

    def record(self):
        fields = dict(self.details())
        containers = filter_elements(self.all, "div", "external-links-container")
        links = [
            link
            for container in containers
            for _, link in self.anchors(container.iter())
        ]
        panels = find_children(
            filter_elements(self.all, "div", "panel-container"), "div", "panel-details"
        )
        return {
            name: fields.get(css_class) for name, css_class in CSS_CLASSES.items()
        } | {
            "has_details": bool(fields),
            "external_link": (
                links[0] if links and "external-links-container" in fields else None
            ),
            "teaser": fields.get("teaser"),
            "bullets": fields.get("bullets-container"),
            "additional_info": shown_text(panels[0]) if panels else None,
        }


EMPTY_PAGE = Page({"url": "", "final_url": None, "html": ""})


class ReferenceImplementation:
    def __init__(self, data_dir):
        self.data_dir = data_dir
        for name in ("table", "pages", "cards", "places"):
            setattr(self, name, cache(getattr(self, name)))

    def table(self, name):
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    def codes(self):
        return {row["state_name"]: row["state"] for row in self.table("state_codes")}

    def usable(self):
        return list(filter(is_usable, self.table("listings")))

    def pages(self, table_name, kind=None):
        fetches = current(self.table(table_name)).items()
        return {
            url: Page(row) for url, row in fetches if kind in (None, row.get("kind"))
        }

    def profile(self, url):
        return self.pages("directory_pages", "profile").get(url, EMPTY_PAGE)

    def website(self, url):
        return self.pages("website_pages").get(url, EMPTY_PAGE)

    # Directory pages

    def city_links(self):
        for url, page in self.pages("directory_pages", "home").items():
            for container in filter_elements(page.all, "div", "cities-container")[:1]:
                items = [
                    li
                    for li in container.iter("li")
                    if "state" not in li.get("class", "")
                ]
                for pos, (_, link) in enumerate(
                    page.anchors(find_children(items, "a"))
                ):
                    parts = link.partition(".com/")[2].split("/")
                    state, city = (
                        (parts[0].lower(), parts[1])
                        if len(parts) == 2
                        else (None, None)
                    )
                    yield dict(
                        home_url=url,
                        link_pos=pos,
                        city_url=link,
                        state=state,
                        city=city,
                    )

    def category_links(self):
        for url, page in self.pages("directory_pages", "city").items():
            lists = find_children(
                filter_elements(page.all, "div", "categories-wrapper"), "ul"
            )
            for pos, (a, link) in enumerate(
                page.anchors(find_children(find_children(lists, "li"), "a"))
            ):
                yield dict(
                    city_url=url,
                    category_pos=pos,
                    category_url=link,
                    label=shown_text(a),
                )

    def cards(self, url):
        page = self.pages("directory_pages", "results").get(url, EMPTY_PAGE)
        card_divs = find_children(
            filter_elements(page.all, "div", "list-container"), "div", "card"
        )
        anchors = enumerate(page.anchors(find_children(card_divs, "a")))
        return [
            dict(page_url=url, card_pos=pos, profile_url=link)
            for pos, (_, link) in anchors
        ]

    def profile_links(self):
        for url in self.pages("directory_pages", "results"):
            yield from self.cards(url)

    def profile_fields(self):
        for url, page in self.pages("directory_pages", "profile").items():
            classes = [css_class for css_class, _ in page.details()]
            for field, value in dict(page.details()).items():
                pos = classes.index(field)
                yield dict(profile_url=url, field=field, field_pos=pos, value=value)

    def profile_records(self):
        for url, page in self.pages("directory_pages", "profile").items():
            yield dict(page.record(), profile_url=url)

    def stream_profile_records(self):
        """The stream reads only profile fetches, so other kinds cannot supersede a profile."""
        for url, row in current(
            group_rows(self.table("directory_pages"), "kind")["profile"]
        ).items():
            yield dict(Page(row).record(), profile_url=url, fetch_id=row["fetch_id"])

    def profile_field_census(self):
        fields = list(self.profile_fields())
        profile_count = len(group_rows(fields, "profile_url"))
        headers = {
            css_class: name.replace("_", " ") for name, css_class in CSS_CLASSES.items()
        }
        for field, rows in group_rows(fields, "field").items():
            yield dict(
                field=field,
                header=headers.get(field, field),
                pages=len(rows),
                filled_pages=sum(row["value"] is not None for row in rows),
                share=len(rows) / profile_count,
            )

    # Websites

    def website_body_text(self):
        return [
            dict(url=url, body_text=p.body)
            for url, p in self.pages("website_pages").items()
        ]

    def website_links(self):
        for url, page in self.pages("website_pages").items():
            for pos, (_, link) in enumerate(page.anchors(page.all)):
                is_internal = host(link) is not None and host(link) == host(page.base)
                yield dict(url=url, link_pos=pos, link=link, is_internal=is_internal)

    def contact_links(self):
        for url, page in self.pages("website_pages").items():
            href, link = page.contact()
            if link:
                is_fetched = self.website(link) is not EMPTY_PAGE
                yield dict(url=url, href=href, contact_url=link, is_fetched=is_fetched)

    def page_emails(self):
        for url, page in self.pages("website_pages").items():
            for email, mentions in Counter(page.emails).items():
                yield dict(url=url, email=email, mentions=mentions)

    def visit(self, link):
        page = self.website(link)
        return sorted({*page.emails, *self.website(page.contact()[1]).emails})

    def harvest_emails(self):
        for row in self.table("listings"):
            emails = self.visit(row["external_link"])
            _, link = self.website(row["external_link"]).contact()
            yield dict(
                row, contact_url=link, emails=str(emails), email_count=len(emails)
            )

    def shared_emails(self):
        urls_by_email = defaultdict(set)
        for url, page in self.pages("website_pages").items():
            for email in page.emails if host(url) else []:
                urls_by_email[email.lower()].add(url)
        for email, urls in urls_by_email.items():
            if len(hosts := set(map(host, urls))) >= 3:
                yield dict(
                    email=email,
                    hosts=len(hosts),
                    pages=len(urls),
                    first_host=min(hosts),
                )

    def site_email_crawl(self):
        for seed_url in group_rows(self.table("listings"), "external_link"):
            site_host = host(self.website(seed_url).base)
            visited, frontier, rows_by_email = set(), {seed_url}, {}
            for hops in count():
                visited |= frontier
                pages = {url: self.website(url) for url in sorted(frontier)}
                for url, page in pages.items():
                    for email in page.emails:
                        rows_by_email.setdefault(
                            email, dict(email=email, hops=hops, page_url=url)
                        )
                links = {
                    link
                    for page in pages.values()
                    for _, link in page.anchors(page.all)
                }
                if not (
                    frontier := {
                        link
                        for link in links - visited
                        if site_host and host(link) == site_host
                    }
                ):
                    break
            yield from (
                dict(row, external_link=seed_url) for row in rows_by_email.values()
            )

    def stream_website_emails(self):
        fetch_times = defaultdict(list)
        for row in self.table("website_pages"):
            page = EMPTY_PAGE if row["html"] is None else Page(row)
            for email in page.emails if host(page.base) else []:
                fetch_times[host(page.base), email].append(row["fetched_at"])
        for (site_host, email), times in fetch_times.items():
            yield dict(
                host=site_host,
                email=email,
                first_seen_at=min(times),
                last_seen_at=max(times),
            )

    def email_refresh_changes(self):
        for *_, row in group_rows(
            sort_by_harvest_order(self.usable()), "state", "profile_url"
        ).values():
            if self.website(row["external_link"]).body is not None:
                old = {email.lower() for email in extract_emails(row["emails"])}
                new = {email.lower() for email in self.visit(row["external_link"])}
                for change, emails in dict(
                    kept=old & new, added=new - old, gone=old - new
                ).items():
                    yield from (
                        dict(row, email=email, change=change) for email in emails
                    )

    # ZIP pages

    def zip_dimension(self):
        for name, state in self.codes().items():
            url = f"https://zips.example.org/{name.replace(' ', '%20')}/"
            tables = filter_elements(
                self.pages("zip_pages").get(url, EMPTY_PAGE).all, "table", "inner_table"
            )
            for pos, row in list(
                enumerate(find_children(find_children(tables, "tbody"), "tr"))
            )[2:]:
                zip_code, city, county, *_ = [
                    *map(shown_text, filter_elements(row, "td")),
                    None,
                    None,
                    None,
                ]
                yield dict(
                    state=state,
                    row_pos=pos,
                    zip_code=zip_code,
                    city=city,
                    county=county,
                )

    def places(self):
        return group_rows(self.zip_dimension(), "state", "zip_code")

    def zip_dimension_merge(self):
        old = group_rows(self.table("zip_places"), "state", "zip_code")
        new = {
            k: rows
            for k, rows in self.places().items()
            if re.fullmatch("[0-9]{5}", k[1] or "")
        }
        refreshed_states = {state for state, _ in new}
        for state, zip_code in {key for key in (*old, *new) if key[1] is not None}:
            old_rows, new_rows = (
                snapshot.get((state, zip_code), []) for snapshot in (old, new)
            )
            if state not in refreshed_states:
                action = "kept"
            elif old_rows and new_rows:
                pairs = [
                    group_rows(rows, "city", "county").keys()
                    for rows in (old_rows, new_rows)
                ]
                action = "same" if pairs[0] == pairs[1] else "changed"
            else:
                action = "removed" if old_rows else "added"
            row_counts = dict(old_rows=len(old_rows), new_rows=len(new_rows))
            yield dict(row_counts, state=state, zip_code=zip_code, action=action)

    # Planning and harvesting

    def workbook_scan(self):
        names = dict(
            Country="country", State="state_name", City="city", Industry="industry"
        )
        for workbook in self.table("keyword_workbooks"):
            try:
                rows = read_workbook_cells(workbook["content"])
            except zipfile.BadZipFile:
                continue
            column_letters = {header: letter for letter, header in rows.pop(1).items()}
            for row_number, cells in sorted(rows.items()):
                values = {
                    name: cells.get(column_letters.get(header))
                    for header, name in names.items()
                }
                if any(values.values()):
                    yield dict(
                        values, file_name=workbook["file_name"], row_pos=row_number - 2
                    )

    def distinct_states(self):
        names = set()
        for rows in group_rows(self.workbook_scan(), "file_name").values():
            country = name = None
            for row in rows:
                country, name = row["country"] or country, row["state_name"] or name
                if country == "United States" and name:
                    names.add(name)
        return [dict(state_name=name, state=self.codes().get(name)) for name in names]

    def search_plan(self, states=None, industries=None):
        links = sorted(
            self.city_links(), key=lambda link: (link["home_url"], link["link_pos"])
        )
        urls = [
            url for url in group_rows(links, "city_url") if url.startswith(SITE_ROOT)
        ]
        paths = [url.removeprefix(SITE_ROOT).split("/") for url in urls]
        terms = sorted(
            self.table("industry_terms"), key=lambda term: term["industry_pos"]
        )
        for state in states or group_rows(self.distinct_states(), "state"):
            cities = [
                path for path in paths if len(path) == 2 and path[0].lower() == state
            ]
            for pos, (state_code, city) in enumerate(cities):
                location = dict(
                    state=state, city_pos=pos, search_city=city.replace("%20", "_")
                )
                for term in (
                    t for t in terms if not industries or t["industry"] in industries
                ):
                    encoded_term = term["industry"].strip().replace(" ", "%20")
                    url = f"{SITE_ROOT}results?term={encoded_term}&where={city},%20{state_code}"
                    yield dict(term | location, search_url=url)

    def directory_harvest(self, states=None, industries=None):
        plan = self.search_plan(states, industries)
        cards = (
            search | card
            for search in plan
            for card in self.cards(search["search_url"])
        )
        for first_card, *_ in group_rows(cards, "state", "profile_url").values():
            record = self.profile(first_card["profile_url"]).record()
            industry = first_card["industry"] if record["has_details"] else None
            emails = str(self.visit(record["external_link"]))
            yield dict(first_card | record, industry=industry, emails=emails)

    def targeted_harvest(self):
        return self.directory_harvest(["ca"], ["Transportation", "Logistics"])

    def harvest_resume(self):
        visited = group_rows(self.table("visited_profiles"), "state", "profile_url")
        return [
            r
            for r in self.directory_harvest()
            if (r["state"], r["profile_url"]) not in visited
        ]

    def fetch_frontier(self):
        records = list(self.directory_harvest())
        site_urls = {row["external_link"] for row in records}
        required_urls = {
            ("search", "directory_pages"): {
                row["search_url"] for row in self.search_plan()
            },
            ("profile", "directory_pages"): {row["profile_url"] for row in records},
            ("website", "website_pages"): site_urls,
            ("contact", "website_pages"): {
                self.website(url).contact()[1] for url in site_urls
            },
        }
        for (stage, table), urls in required_urls.items():
            fetches_by_url = group_rows(self.table(table), "url")
            for url in (url for url in urls if re.match("https?://", url or "")):
                if all(row["html"] is None for row in fetches_by_url[url]):
                    last_attempt = max(
                        (row["fetched_at"] for row in fetches_by_url[url]), default=None
                    )
                    attempts = len(group_rows(fetches_by_url[url], "fetch_id"))
                    yield dict(
                        stage=stage,
                        url=url,
                        attempts=attempts,
                        last_attempt_at=last_attempt,
                    )

    def trail_end(self, profile_url):
        record = self.profile(profile_url).record()
        if self.profile(profile_url) is EMPTY_PAGE:
            return "no_profile", "directory_pages", profile_url
        if (link := record["external_link"]) is None:
            outcome = "no_website" if record["has_details"] else "no_details"
            return outcome, "directory_pages", profile_url
        for stage, url in (
            ("website", link),
            ("contact", self.website(link).contact()[1]),
        ):
            if url is None:
                return "no_contact_link", "website_pages", link
            if self.website(url) is EMPTY_PAGE:
                return f"{stage}_missing", "website_pages", url
            if self.website(url).emails:
                return f"found_on_{stage}", "website_pages", url
        return "no_emails", "website_pages", url

    def harvest_outcomes(self):
        statuses = {
            (table, row["url"]): row["status"]
            for table in ("directory_pages", "website_pages")
            for row in sorted(
                self.table(table), key=lambda r: (r["fetched_at"], r["fetch_id"])
            )
        }
        for row in self.directory_harvest():
            outcome, table, url = self.trail_end(row["profile_url"])
            assert outcome.startswith("found") == (row["emails"] != "[]")
            yield dict(
                row,
                outcome=outcome,
                last_url=url,
                last_status=statuses.get((table, url)),
            )

    def sample(self, row, url):
        for card in self.cards(url)[:5]:
            fields = dict(self.profile(card["profile_url"]).details())
            yield row | card | {
                name: fields.get(css) for name, css in CSS_CLASSES.items()
            }

    def keyword_sample_harvest(self):
        for search in run_sql(
            load_sql_statements()["keyword_search_plan"], self.data_dir
        ).to_pylist():
            yield from self.sample(search, search["search_url"])

    def category_sample_harvest(self):
        categories = group_rows(self.category_links(), "city_url")
        for city, *_ in group_rows(self.city_links(), "home_url").values():
            for category in categories[city["city_url"]][:1]:
                yield from self.sample(city | category, category["category_url"])

    def category_full_harvest(self):
        cities = group_rows(self.city_links(), "city_url")
        for category in self.category_links():
            for city in cities[category["city_url"]][:1]:
                for card in self.cards(category["category_url"]):
                    yield city | category | card | self.profile(
                        card["profile_url"]
                    ).record()

    # City files and cleanup

    def city_records(self):
        pattern = re.compile(
            rf"results/(([^/]*)_({'|'.join(self.codes().values())})\.csv)"
        )
        for file in self.table("city_files"):
            match = pattern.fullmatch(file["file_path"])
            if not match or len(file["content"].encode()) <= 2:
                continue
            source = dict(
                zip(("file_name", "search_city", "state"), match.groups(), strict=True)
            )
            header, *records = parse_csv_records(file["content"])
            for pos, cells in enumerate(records):
                yield dict(source, row_pos=pos), header, cells

    def city_file_rejects(self):
        for source, header, cells in self.city_records():
            if not cells or len(cells) > len(header):
                yield dict(
                    source, reason="too_many_fields" if cells else "unclosed_quote"
                )

    def city_file_scan(self):
        for source, header, cells in self.city_records():
            if cells and len(cells) <= len(header):
                values = dict(reversed(list(zip(header, cells, strict=False))))
                values = {
                    key: value
                    for key, value in values.items()
                    if value not in STR_NA_VALUES
                }
                fields = {
                    name.replace(" ", "_"): values.pop(name, None) for name in HEADERS
                }
                yield dict(source | fields, others=values)

    def city_file_layouts(self):
        files = [
            dict(
                file,
                header=re.split("\r?\n", file["content"].removeprefix("\ufeff"))[0],
            )
            for file in self.table("city_files")
            if file["file_path"].endswith(".csv") and len(file["content"].encode()) > 2
        ]
        for header, group in group_rows(files, "header").items():
            (columns,) = parse_csv_records(header)
            yield dict(
                header=header,
                files=len(group),
                first_file=min(file["file_path"] for file in group),
                column_count=len(columns),
                missing_fields="|".join(sorted(set(HEADERS) - set(columns))),
                extra_fields="|".join(sorted(set(columns) - set(HEADERS))),
            )

    def located(self, records, places):
        for row in filter(is_usable, records):
            if zip_code := extract_zip(row["address"]):
                yield from (
                    place | row for place in places.get((row["state"], zip_code), [])
                )

    def report(self, records, states):
        by_state = group_rows(self.located(records, self.places()), "state")
        for rows in (by_state[state] for state in states):
            addresses = sorted(row["address"] for row in rows)
            for row in rows:
                preceding_count = bisect_left(addresses, row["address"])
                match_count = bisect_right(addresses, row["address"]) - preceding_count
                yield dict(
                    row, is_duplicate=match_count > 1, address_rank=preceding_count + 1
                )

    def stream_city_files(self):
        places = group_rows(self.table("zip_places"), "state", "zip_code")
        return self.located(self.city_file_scan(), places)

    def state_cleanup_report(self):
        return self.report(self.city_file_scan(), REPORT_STATES)

    def state_cleanup_keep_extras(self):
        dropped_columns = dict(
            nj=["teaser"], tx=["teaser"], ny=["teaser", "bullets-container"]
        )
        for row in self.report(self.city_file_scan(), dropped_columns):
            extra_columns = sorted(
                set(row["others"]) - set(dropped_columns[row["state"]])
            )
            yield dict(
                row,
                extras="|".join(f"{key}={row['others'][key]}" for key in extra_columns)
                or None,
            )

    def results_folder_publish(self):
        defaults = dict(search_city=None, rows_with_emails=None, yellow_rows=None)
        by_city = group_rows(self.directory_harvest(), "state", "search_city")
        for state, city in group_rows(self.search_plan(), "state", "search_city"):
            rows = by_city[state, city]
            file = dict(
                defaults, file_name=f"{city}_{state}.csv", kind="city", state=state
            )
            with_emails = sum(row["emails"] != "[]" for row in rows)
            yield dict(
                file,
                search_city=city,
                data_rows=len(rows),
                rows_with_emails=with_emails,
            )
        for state, rows in group_rows(self.harvest_to_report(), "state").items():
            file = dict(
                defaults, file_name=f"{state}_final.xlsx", kind="report", state=state
            )
            yield dict(
                file,
                data_rows=len(rows),
                yellow_rows=sum(r["is_duplicate"] for r in rows),
            )

    def harvest_to_report(self):
        fields = [name.replace(" ", "_") for name in HEADERS]
        records = (
            row | {name: None for name in fields if row[name] in STR_NA_VALUES}
            for row in self.directory_harvest()
        )
        return self.report(records, REPORT_STATES)

    # Businesses

    def business_clusters(self):
        adjacency = defaultdict(set)
        for row in self.usable():
            digits = re.sub("[^0-9]", "", row["phone_number"] or "")
            match_keys = [(digits,)] if len(digits) == 10 else []
            if row["business_name"] is not None:
                match_keys.append(
                    (row["business_name"].lower(), row["address"].lower())
                )
            adjacency[row["profile_url"]].update(match_keys)
            for match_key in match_keys:
                adjacency[match_key].add(row["profile_url"])
        while adjacency:
            start, frontier = adjacency.popitem()
            component = {start}
            while frontier:
                component |= frontier
                frontier = {
                    n for node in frontier for n in adjacency.pop(node)
                } - component
            urls = sorted(node for node in component if isinstance(node, str))
            for url in urls:
                yield dict(profile_url=url, cluster_url=urls[0], cluster_size=len(urls))

    def business_master(self):
        clusters = {row["profile_url"]: row for row in self.business_clusters()}
        listings = (
            row | clusters[row["profile_url"]]
            for row in sort_by_harvest_order(self.usable())
        )
        for rows in group_rows(listings, "cluster_url").values():
            merged = rows[0] | {
                k: v for row in rows for k, v in row.items() if v is not None
            }
            emails = {
                email.lower() for row in rows for email in extract_emails(row["emails"])
            }
            counts = dict(profiles=merged["cluster_size"], listing_rows=len(rows))
            yield dict(merged | counts, emails=str(sorted(emails)))
