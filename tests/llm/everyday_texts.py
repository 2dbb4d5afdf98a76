"""Hand-written sentences with PII spans annotated between « and ». All people, numbers and secrets are fictional."""

import re

ANNOTATED_PII_TEXTS = """
Please ask «John Smith» about it
password is «hunterTwo»
password = "«a!b@c#d$e%f^g&h*i(j)k1»"
The server answers at «2001:0db8:85a3:0000:0000:8a2e:0370:7334» since Monday.
«Ingrid Halvorsen» took over the accounts last spring.
I had lunch with «Tobias Brandt» and «Mei Lin» yesterday.
The report was written by «Oluwaseun Adeyemi».
Could you forward this to «Siobhan O'Connor» before noon?
According to «Rafael Montoya», the parcel never arrived.
Our landlord, «Greta van Dijk», raised the rent again.
Hi «Emma», the keys are under the mat.
The patient, «Harold J. Finch», was discharged on Friday.
Yesterday «Noor Haddad» sent the wrong file.
We hired «Katarzyna Nowak-Lewis» as head of sales.
That is «Duncan McAllister»'s bicycle.
Prof. «Yamamoto» will not be teaching this term.
Kind regards, «Beatrice Okafor»
«Sarah» said that the roof still leaks.
Witnesses saw «Émile Durand» leave at dusk.
The prize went to «Anh Tuan Pham» this year.
Nobody has heard from «Zoltan» since the move.
The wifi password is «sunflower42» if you need it.
I changed my password to «Blue$ky2031» this morning.
export DB_PASSWORD=«tr0ub4dor»
Your temporary passcode: «Xk29fLq8»
login admin, pwd «letMeIn»
My passphrase is «correct-horse-battery» for now.
Use the token «9f8e7d6c5b4a39281706f5e4d3c2b1a0» in the header.
Ring me on «(415) 555-0132» after six.
They moved to «48 Juniper Road» in the autumn.
He was born on «14 March 1975» in a small town.
Her passport number «K48201937» expires soon.
""".strip().splitlines()

PII_FREE_TEXTS = """
We flew from New York to San Francisco on Tuesday.
The password is required and must be changed often.
She studied at Leiden University for two years.
Released under the Apache License, Version 2.0.
All Rights Reserved.
The Pacific Ocean covers a third of the planet.
Please ask the driver about it.
Call getElementById before the page has loaded.
It rained all week in Buenos Aires.
On Friday the shop closes early.
Forgot your password? Click the link below.
Shares of Acme Corp fell by 3% at 10:30:15.
How To Bake Better Bread At Home
The key is patience, and the secret is practice.
They crossed the Golden Gate Bridge on foot.
Most laptops ship with Microsoft Windows.
""".strip().splitlines()


def unmarked(line: str) -> tuple[str, set[tuple[int, int]]]:
    """Strip the annotation markers and return the plain text with the (start, end) offsets of each PII span."""
    matches = enumerate(re.finditer("«.*?»", line))
    return re.sub("[«»]", "", line), {
        (match.start() - 2 * i, match.end() - 2 * i - 2) for i, match in matches
    }
