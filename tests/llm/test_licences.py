"""Licence notices are told apart from those of related licences."""

import pytest

from beatline.llm import licences

GNU = ("This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name}General "
       "Public License as published by the Free Software Foundation; either version {version} of the License, or (at your "
       "option) any later version.")
CC = "This work is licensed under a Creative Commons Attribution{more} 4.0 International License."


@pytest.fixture(scope="module")
def matcher():
    words = {t for _, notice in licences.TEMPLATES for t in licences.terms(notice)}
    return licences.Matcher(dict.fromkeys(words, 5.0), 9.0, 0.7)


@pytest.mark.parametrize("notice, licence", [
    (GNU.format(what="program", name="", version="2"), "GPL-2.0"),
    (GNU.format(what="program", name="", version="3"), "GPL-3.0"),
    (GNU.format(what="library", name="Lesser ", version="2.1"), "LGPL-2.1"),
    (GNU.format(what="library", name="Lesser ", version="3"), "LGPL-3.0"),
    (GNU.format(what="program", name="Affero ", version="3"), "AGPL-3.0"),
    (CC.format(more=""), "CC-BY-4.0"),
    (CC.format(more="-ShareAlike"), "CC-BY-SA-4.0"),
    (CC.format(more="-NonCommercial"), "CC-BY-NC-4.0"),
    (CC.format(more="-NonCommercial-NoDerivatives"), None),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted.", "ISC"),
    ("Licensed under the Apache License, Version 1.1", None),
    ("", None),
])
def test_the_right_member_of_a_family_matches(matcher, notice, licence):
    found = matcher.match(f"# Some file\n\n{notice}\n\nint a;")
    assert (found and found[1]) == licence
