"""Jobs for stored web pages: crawl scoping, text extraction and sports result parsing."""
