"""Texts by which licences are declared: their names and the usual headers of source files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass


def split_words(text: str) -> list[str]:
    """Words in lower case: runs of digits and letters."""
    return re.findall("[0-9a-z]+", text.lower())


def find_words(words: Sequence[str], phrase: Sequence[str], first: int = 0) -> int:
    """Word at which ``phrase`` begins, at or after ``first``."""
    return next(i for i in range(first, len(words)) if list(words[i:i + len(phrase)]) == list(phrase))


@dataclass(frozen=True)
class Notice:
    """A licence's notice, with the phrases that a text must hold word for word, in their order."""

    label: str
    text: str
    phrases: tuple[str, ...]

    @property
    def words(self) -> list[str]:
        return split_words(self.text)

    @property
    def placed_phrases(self) -> list[tuple[int, list[str]]]:
        """Each phrase's words, after the word of the notice at which they begin."""
        placed, reached = [], 0
        for phrase in map(split_words, self.phrases):
            reached = find_words(self.words, phrase, reached)
            placed.append((reached, phrase))
        return placed


GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""
BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = "This software is provided by the copyright holders and contributors \"as is\""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""


def gnu_header(label: str, name: str, version: str) -> Notice:
    """The header that source files under a GNU licence carry."""
    return Notice(label, GNU_HEADER.format(name=name, version=version),
                  (f"{name} as published by the Free Software Foundation", f"version {version}"))


#: Families of licences, recognised by name alone.
FAMILIES = (
    Notice("gpl", "This work is licensed under the GNU General Public License", ("GNU General Public License",)),
    Notice("apache", "Licensed under the Apache License", ("Apache License",)),
    Notice("cc-by", "Licensed under CC BY", ("CC BY",)),
    Notice("mit", "Released under the MIT License", ("MIT License",)),
)
NOTICES = (
    *FAMILIES,
    Notice("gpl-3.0", "Licensed under the GNU General Public License version 3", ("GNU General Public License version 3",)),
    Notice("gpl-2.0", "Licensed under the GNU General Public License version 2", ("GNU General Public License version 2",)),
    gnu_header("gpl-3.0", "GNU General Public License", "3"),
    gnu_header("gpl-2.0", "GNU General Public License", "2"),
    Notice("lgpl", "Licensed under the GNU Lesser General Public License", ("GNU Lesser General Public License",)),
    gnu_header("lgpl-3.0", "GNU Lesser General Public License", "3"),
    gnu_header("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    gnu_header("agpl-3.0", "GNU Affero General Public License", "3"),
    Notice("apache-2.0", APACHE_HEADER, ("Apache License, Version 2.0",)),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", ("CC BY-NC",)),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", ("CC BY-SA",)),
    Notice("mit", MIT_TEXT, ("Permission is hereby granted, free of charge",)),
    Notice("bsd", BSD_CONDITIONS, ("Redistribution and use in source and binary forms",)),
    Notice("bsd-2-clause", f"{BSD_CONDITIONS} {BSD_DISCLAIMER}",
           ("Redistribution and use in source and binary forms", "This software is provided by")),
    Notice("bsd-3-clause", f"{BSD_CONDITIONS} {BSD_NAMES}", ("Redistribution and use in source and binary forms", "Neither the name of")),
    Notice("mpl", MPL_HEADER, ("Mozilla Public License",)),
    Notice("isc", ISC_TEXT, ("Permission to use, copy, modify, and/or distribute this software for any purpose",)),
)
